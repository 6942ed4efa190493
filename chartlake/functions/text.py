"""Text parsing and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_if_matches(
    text: Column | str, pattern: str, data_type: str, strict: bool = False
) -> Column:
    """Cast strings that fully match ``pattern``, since Spark's casts alone are too permissive.

    Invalid input returns null, or fails the job if ``strict``. Null input always returns null.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.format_string(f"'%s' is not a valid {data_type}", text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def parse_count(text: Column | str, strict: bool = False) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign and surrounding spaces."""
    return cast_if_matches(text, r" *[+-]?[0-9]+ *", "long", strict)


def fold_label(text: Column | str) -> Column:
    """Trim and lowercase a tag or title for comparison, returning null if it is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def words(text: Column | str) -> Column:
    """Extract lowercase Unicode alphanumeric tokens. Null input returns an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory of a path, or an empty string if the path has no slash."""
    file_name = F.substring_index(path, "/", -1)
    return F.left(path, F.length(path) - F.length(file_name) - 1)


def relative_path_parts(path: Column | str, root: str) -> Column:
    """Return the segments of ``path`` below its ancestor ``root``. Both must be fully qualified."""
    root_depth = len([part for part in root.split("/") if part])
    parts = F.split(path, "/+")
    return F.slice(parts, root_depth + 1, F.array_size(parts))
