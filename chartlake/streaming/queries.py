"""Queries that replay a dataset through the streaming jobs, restarting them between batches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.silver import (
    COUNTS,
    KEY,
    overwrite_snapshots,
    count_bronze_items_per_snapshot,
)
from chartlake.session import session_setting
from chartlake.sources.datasets import load
from chartlake.sources.lake import Lake
from chartlake.streaming import failures, metrics, milestones
from chartlake.streaming.replay import split_by_day, replay_batches, replay

# Default time at which the file stream is stopped and restarted.
RESTART_AT = datetime(2024, 3, 1, 6, 5, tzinfo=UTC)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric points through all built-in rules and return the resulting alerts."""
    points_source = load(spark, data_dir, "metric_points"), "received_at"
    return replay(metrics.raise_alerts, Lake.fresh(spark), points_source).select(
        "feed_id", "metric", "window_start", "window_end", "observed", "severity"
    )


def timely_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final, append-only alerts for all built-in rules, using a ten-minute watermark.

    Points are replayed in daily batches. Unlike ``stream_alerts``, this keeps only open windows in
    state, at the cost of dropping points that arrive after their windows close.
    """
    lake = Lake.fresh(spark)
    points_df = load(spark, data_dir, "metric_points")
    if daily_batches := [[day_df] for day_df in split_by_day(points_df, "received_at")]:
        # Skip no-data micro-batches: in a replay, the next batch follows at once and closes windows.
        with session_setting(
            spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            replay_batches(metrics.send_final_alerts, lake, daily_batches)
    alerts_df = replay_batches(
        metrics.send_final_alerts, lake, [[metrics.build_watermark_sentinel(points_df)]]
    )
    return alerts_df.select(
        "feed_id", "metric", "window_start", "window_end", "observed", "severity"
    )


def stream_late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric points that arrived too late for a timely alert.

    Many late points indicate that a feed reports slowly and that its alerts are less reliable.
    """
    points_source = load(spark, data_dir, "metric_points"), "received_at"
    return replay(metrics.divert_late_points, Lake.fresh(spark), points_source)


def stream_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps to investigate for each failed-run alert.

    The result has one row per signal and step that failed around the same time.
    """
    points_source = load(spark, data_dir, "metric_points"), "received_at"
    activities_source = load(spark, data_dir, "activity_runs"), "started_at"
    return replay(
        failures.explain_failures, Lake.fresh(spark), points_source, activities_source
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into outages, returning one row per feed and burst of failed steps."""
    activities_source = load(spark, data_dir, "activity_runs"), "started_at"
    return replay(failures.track_bursts, Lake.fresh(spark), activities_source)


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date on which each video reaches 100K, 1M, 10M and 100M views."""
    snapshots_source = load(spark, data_dir, "video_snapshots"), "_batch_date"
    return replay(milestones.announce_milestones, Lake.fresh(spark), snapshots_source)
