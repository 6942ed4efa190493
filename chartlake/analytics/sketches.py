"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle of silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.plans.silver import COUNTS

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error below 1%.
REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_reach_sketches(silver: DataFrame) -> DataFrame:
    """Build snapshot counts and mergeable video and channel HLL sketches per date and category."""
    return silver.groupBy("_batch_date", "category_id").agg(
        F.count("*").alias("snapshots"),
        _distinct_sketch("video_id").alias("videos"),
        _distinct_sketch("channel_id").alias("channels"),
    )


def estimate_rolling_reach(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate rolling distinct video and channel counts by merging the daily sketches."""
    periods = sketches.withColumn(
        "days_later", F.explode(F.lit(list(range(trailing_days))))
    )
    period_end = (
        F.date_add("_batch_date", "days_later").cast("string").alias("_batch_date")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("videos", "channels")
    ]
    return (
        periods.groupBy(period_end, "category_id")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            *estimates,
            F.min("days_later").alias("idle"),
        )
        .filter(F.col("idle") == 0)
        .drop("idle")
    )


def estimate_count_quantiles(
    silver: DataFrame, measures: Sequence[str] = tuple(COUNTS)
) -> DataFrame:
    """Compute the exact min and max and approximate quantiles per category and measure."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("snapshots"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in measures
    ]
    return (
        silver.groupBy("category_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("category_id", F.inline("summaries"))
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid ids. Add a prefix so they are counted.
    return F.hll_sketch_agg(F.concat(F.lit("#"), column), REGISTER_BITS)
