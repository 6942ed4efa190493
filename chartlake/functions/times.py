"""Date, timestamp and duration helpers. Results are in UTC regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.errors import InvalidBatchDateError
from chartlake.functions.text import cast_if_matches

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Accepted formats for batch dates, publish timestamps and ISO 8601 video durations.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_DURATION_PATTERN = (
    r"\AP(?!\z)([0-9]{1,9}D)?(T(?!\z)([0-9]{1,9}H)?([0-9]{1,9}M)?([0-9]{1,9}S)?)?\z"
)
_UNIT_SECONDS = {"D": SECONDS_PER_DAY, "H": 3_600, "M": 60, "S": 1}


def is_batch_date(text: str) -> bool:
    """Return whether ``text`` is a valid yyyy-MM-dd date."""
    try:
        return bool(re.fullmatch(_DATE_PATTERN, text) and date.fromisoformat(text))
    except ValueError:
        return False


def require_batch_date(text: str) -> str:
    """Return ``text`` if it is a valid batch date, otherwise raise ``InvalidBatchDateError``."""
    if not is_batch_date(text):
        raise InvalidBatchDateError(
            f"{text!r} is not a real date written as yyyy-MM-dd"
        )
    return text


def resolve_batch_date(text: str | None) -> str:
    """Validate a job's date argument, defaulting to the current UTC date if missing or blank."""
    if text is None or not text.strip():
        return datetime.now(UTC).date().isoformat()
    return require_batch_date(text)


def parse_batch_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd folder name as a date, returning null if it is invalid."""
    return cast_if_matches(text, _DATE_PATTERN, "date")


def parse_utc(text: Column | str, strict: bool = False) -> Column:
    """An instant written exactly like 2024-01-31T23:59:59Z. Other text is null, or an error."""
    return cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp", strict)


def duration_seconds(text: Column | str) -> Column:
    """Convert a P[nD][T[nH][nM][nS]] duration to seconds, returning null if it is malformed."""
    parts = [
        F.zeroifnull(F.regexp_extract(text, f"([0-9]+){unit}", 1).try_cast("long"))
        * seconds
        for unit, seconds in _UNIT_SECONDS.items()
    ]
    return F.when(F.regexp_like(text, F.lit(_DURATION_PATTERN)), sum(parts))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return _extract_time_part(instant, 3_600, 24)


def format_utc(instant: Column | str) -> Column:
    """An instant as text like 2024-01-31T23:59:59Z."""
    hms = (
        utc_hour(instant),
        _extract_time_part(instant, 60, 60),
        _extract_time_part(instant, 1, 60),
    )
    return F.concat(
        utc_date(instant).cast("string"), F.format_string("T%02d:%02d:%02dZ", *hms)
    )


def at_utc_time(day: Column | str, utc_time: time) -> Column:
    """Combine ``day``, a date or date string, with ``utc_time`` into a timestamp."""
    midnight = F.unix_date(F.to_date(day)).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(
        midnight + utc_time.hour * 3_600 + utc_time.minute * 60 + utc_time.second
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(instant: Column | str, minutes: Column | int) -> Column:
    """Return a timestamp's bucket index, in intervals of ``minutes`` since the Unix epoch."""
    return F.floor(F.floor(F.unix_seconds(instant) / 60) / minutes)


def add_minutes(instant: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, unaffected by daylight saving transitions."""
    offset_micros = F.lit(minutes).cast("long") * MICROS_PER_MINUTE
    return F.timestamp_micros(F.unix_micros(instant) + offset_micros)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def year_month(year: Column | str, month: Column | str) -> Column:
    """Format a year and month like 2024-02, returning an empty string if both are null."""
    return F.concat_ws("-", year, F.lpad(month, 2, "0"))


def _extract_time_part(
    instant: Column | str, unit_seconds: int, modulus: int
) -> Column:
    return F.pmod(F.floor(F.unix_seconds(instant) / unit_seconds), F.lit(modulus)).cast(
        "int"
    )
