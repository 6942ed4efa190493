"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime, time

import pytest
from pyspark.errors import PySparkException

from chartlake.errors import InvalidBatchDateError
from chartlake.functions import measures, text, times
from tests.builders import make_df, utc


def evaluate(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(values, df.select(function("value")).toArrow().column(0).to_pylist())
    )


CASES = {
    "counts": (
        text.parse_count,
        "STRING",
        {" 77 ": 77, "+15": 15, "007": 7, "-1": -1, "9223372036854775807": 2**63 - 1}
        | dict.fromkeys([None, "", "1.5", "2e4", "1,204", "\t7", "7\n", "٧", "9" * 20]),
    ),
    "instants": (
        times.parse_utc,
        "STRING",
        {"2024-03-10T02:30:00Z": utc("2024-03-10 02:30")}
        | dict.fromkeys(
            ["2024-02-30T00:00:00Z", "2024-01-31T23:59:59.5Z", "2024-01-31T23:59:59"]
        ),
    ),
    "batch dates": (
        times.parse_batch_date,
        "STRING",
        {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(["2024-3-1", "2023-02-29", "20240301"]),
    ),
    "durations": (
        times.duration_seconds,
        "STRING",
        {"P0D": 0, "PT7M5S": 425, "P1DT2H": 93_600, "P999999999D": 86_399_999_913_600}
        | dict.fromkeys(
            [None, "P", "PT", "P1DT", "P1M", "pt5s", "PT1234567890S", "PT5S\n"]
        ),
    ),
    "labels": (text.fold_label, "STRING", {" ÄB ": "äb", "\tA": "\ta", "  ": None}),
    "words": (text.words, "STRING", {"Ab, ЖЮ-9 🔥": ["ab", "жю", "9"], None: []}),
    "folders": (
        text.parent_folder,
        "STRING",
        {"a/b/c": "a/b", "c": "", "/c": "", "a/": "a"},
    ),
    "dates": (
        times.utc_date,
        "TIMESTAMP",
        {utc("1969-12-31 23:59:59.5"): date(1969, 12, 31)},
    ),
    "instants as text": (
        times.format_utc,
        "TIMESTAMP",
        {utc("2024-03-10 02:30:07"): "2024-03-10T02:30:07Z", None: None},
    ),
    "deadlines": (
        lambda day: times.at_utc_time(day, time(6, 30)),
        "STRING",
        {"2024-03-10": utc("2024-03-10 06:30")},
    ),
    "weeks": (
        times.week_start,
        "DATE",
        {date(2024, 3, 3): date(2024, 2, 26), date(2024, 3, 4): date(2024, 3, 4)},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_expression(spark, configure, case, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    function, data_type, expected = CASES[case]
    assert evaluate(spark, function, data_type, list(expected)) == expected


@pytest.mark.parametrize("parse", [text.parse_count, times.parse_utc])
def test_strict_parsing_rejects_invalid_strings_but_allows_null(spark, parse):
    def parse_strict(column):
        return parse(column, strict=True)

    assert evaluate(spark, parse_strict, "STRING", [None]) == {None: None}
    with pytest.raises(PySparkException, match="'n/a' is not a valid"):
        evaluate(spark, parse_strict, "STRING", ["n/a"])


def test_engagement_is_likes_per_thousand_views(spark):
    counts = make_df(
        spark, "like_count BIGINT, view_count BIGINT", [(1, 3), (2, 0), (1, 32_000)]
    )
    rates = [rate for (rate,) in counts.select(measures.engagement_rate()).collect()]
    assert rates == [333.3333, 2000.0, 0.0313]


@pytest.mark.parametrize("blank", [None, "", "  "])
def test_blank_batch_date_defaults_to_current_utc_date(blank):
    before = datetime.now(UTC).date()
    assert (
        before
        <= date.fromisoformat(times.resolve_batch_date(blank))
        <= datetime.now(UTC).date()
    )


@pytest.mark.parametrize(
    "bad", ["2024-3-1", "2024-02-30", "20240301", "2024-03-01\n", "latest"]
)
def test_malformed_batch_date_is_rejected(bad):
    with pytest.raises(InvalidBatchDateError):
        times.resolve_batch_date(bad)
