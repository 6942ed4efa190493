"""Engagement metrics by category, duration and publish time, plus outlier detection."""

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.videos import get_first_snapshots, get_latest_snapshots
from chartlake.functions.measures import engagement_rate, latest_known
from chartlake.functions.times import (
    at_utc_time,
    duration_seconds,
    seconds_between,
    utc_date,
    utc_hour,
)
from chartlake.operators.joins import LookupTable, null_safe_join
from chartlake.operators.quantiles import exact_median, exact_quantiles
from chartlake.sources.scratch import materialize

FETCH_TIME = time(6, 0)

# Inclusive upper bound of each band in seconds. The final "long" band is unbounded.
DURATION_BANDS = {"live": 0, "short": 60, "medium": 1_200}

_CUBE_DIMENSIONS = ["batch_month", "category_id", "definition"]


def engagement_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of engagement metrics over trending month, category and definition.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month (4), category (2), definition (1).
    Measures are pre-aggregated to the finest grain, so the cube expands those rows into its eight
    grouping sets instead of every snapshot.
    """
    facts = silver.withColumn("batch_month", F.substring("_batch_date", 1, 7))
    channel_totals = facts.groupBy(*_CUBE_DIMENSIONS, "channel_id").agg(
        F.count("*").alias("snapshots"),
        F.sum("view_count").alias("views"),
        F.sum(engagement_rate()).alias("rates"),
    )
    measures = _build_cube(
        channel_totals,
        F.sum("snapshots").alias("snapshots"),
        F.count_distinct("channel_id").alias("channels"),
        F.sum("views").alias("total_views"),
        (F.sum("rates") / F.sum("snapshots")).alias("avg_engagement_rate"),
    )
    distinct_videos = facts.select(*_CUBE_DIMENSIONS, "video_id").distinct()
    video_counts = _build_cube(
        distinct_videos, F.count_distinct("video_id").alias("videos")
    )
    join_keys = ["rolled_up", *_CUBE_DIMENSIONS]
    return null_safe_join(measures, video_counts, join_keys).select(
        *join_keys,
        "snapshots",
        "videos",
        "channels",
        "total_views",
        "avg_engagement_rate",
    )


def aggregate_by_duration_band(silver: DataFrame) -> DataFrame:
    """Aggregate views and likes from each video's latest snapshot by category and duration band."""
    band = F.when(F.isnull("seconds"), "unknown")
    for band_name, max_seconds in DURATION_BANDS.items():
        band = band.when(F.col("seconds") <= max_seconds, band_name)
    total_views = F.sum("view_count")
    return (
        get_latest_snapshots(silver)
        .withColumn("seconds", duration_seconds("duration"))
        .groupBy("category_id", band.otherwise("long").alias("band"))
        .agg(
            F.count("*").alias("videos"),
            F.avg("seconds").alias("avg_seconds"),
            total_views.alias("total_views"),
            F.try_divide(1000.0 * F.sum("like_count"), total_views).alias(
                "likes_per_thousand"
            ),
        )
    )


def time_to_trend(silver: DataFrame, fetch_time: time = FETCH_TIME) -> DataFrame:
    """Summarize the hours from a video's publication to its first fetch, per category.

    Videos with a null publish time, or one later than the first fetch, are counted as ``unusable``.
    """
    delay = (
        seconds_between("published_at", at_utc_time("_batch_date", fetch_time)) / 3_600
    )
    video_delays = materialize(
        get_first_snapshots(silver).select(
            "category_id", F.when(delay >= 0, delay).alias("hours")
        )
    )
    return exact_quantiles(
        video_delays,
        ["category_id"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        F.count("*").alias("videos"),
        F.count_if(F.isnull("hours")).alias("unusable"),
        F.count_if(F.col("hours") <= 24).alias("within_day"),
    )


def aggregate_by_publish_slot(silver: DataFrame) -> DataFrame:
    """Compute video count, mean days trending and median peak views per publish slot.

    A slot is a UTC weekday (Monday is 1) and hour.
    """
    slot_keys = ["publish_weekday", "publish_hour"]
    video_stats = materialize(
        silver.groupBy("video_id")
        .agg(
            latest_known("published_at"),
            F.count("*").alias("stay"),
            F.max("view_count").alias("peak"),
        )
        .dropna(subset="published_at")
        .select(
            F.weekday(utc_date("published_at")) + 1,
            utc_hour("published_at"),
            "stay",
            "peak",
        )
        .toDF(*slot_keys, "stay", "peak")
    )
    aggregates = F.count("*").alias("videos"), F.avg("stay").alias("avg_days_trending")
    return exact_median(
        video_stats, slot_keys, "peak", "median_peak_views", *aggregates
    )


def engagement_outliers(
    silver: DataFrame, threshold: float = 6, min_group_size: int = 5
) -> DataFrame:
    """Return snapshots whose like rate is far from the median for their date and category.

    The score is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    group_keys = ["_batch_date", "category_id"]
    valid_snapshots = silver.filter(
        (F.col("view_count") > 0) & (F.col("like_count") > 0)
    )
    like_rate = F.col("like_count") / F.col("view_count") * 1000
    rates = materialize(
        valid_snapshots.select("video_id", *group_keys, like_rate.alias("rate"))
    )
    medians = exact_median(
        rates, group_keys, "rate", "median_rate", F.count("*").alias("peers")
    )
    eligible_groups = medians.filter(F.col("peers") >= min_group_size).drop("peers")
    with_median = LookupTable(eligible_groups, group_keys).join_to(rates)

    residual = F.col("rate") - F.col("median_rate")
    abs_deviations = with_median.withColumn("distance", F.abs(residual))
    mads = LookupTable(
        exact_median(abs_deviations, group_keys, "distance", "deviation"), group_keys
    )
    scored = mads.join_to(with_median).withColumn(
        "score", F.try_divide(residual, "deviation")
    )
    return scored.filter(F.abs("score") > threshold)


def _build_cube(df: DataFrame, *measures: Column) -> DataFrame:
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return df.cube(*_CUBE_DIMENSIONS).agg(grouping_id, *measures)
