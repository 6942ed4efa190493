"""Data quality checks. Each returns (check_name, observed, passed) rows to report or enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.errors import DataQualityError


def build_check_results(
    metrics: DataFrame, check_name: str, passed: Column
) -> DataFrame:
    """Add the check name and pass/fail flag to a DataFrame of ``observed`` values."""
    return metrics.select(
        F.lit(check_name).alias("check_name"), "*", passed.alias("passed")
    )


def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """Check that the table has at least one row, and report its row count."""
    counts = df.agg(F.count("*").alias("observed"))
    return build_check_results(counts, f"{table_name}_not_empty", F.col("observed") > 0)


def check_not_null(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Check that ``column`` has no nulls, overall or per group.

    ``checked`` is the row count and ``observed`` is the null count.
    """
    counts = df.groupBy(*by).agg(
        F.count("*").alias("checked"), F.count_if(F.isnull(column)).alias("observed")
    )
    return build_check_results(counts, f"{column}_not_null", F.col("observed") == 0)


def enforce_checks(checks: DataFrame) -> None:
    """Raise ``DataQualityError`` if any check failed."""
    failure = checks.filter(~F.col("passed")).drop("passed").first()
    if failure:
        raise DataQualityError(
            ", ".join(f"{name}={value}" for name, value in failure.asDict().items())
        )
