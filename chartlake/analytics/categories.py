"""Top videos and chart share by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.batches import build_calendar
from chartlake.operators.joins import null_safe_join
from chartlake.operators.ranking import top_per_group
from chartlake.sources.scratch import materialize


def get_daily_top_videos(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` videos by views per date and category, with their view share."""
    group_keys = ["_batch_date", "category_id"]
    top_videos = top_per_group(
        silver, group_keys, [F.desc("view_count"), "video_id"], k
    )
    totals = silver.groupBy(group_keys).agg(F.sum("view_count").alias("group_views"))
    view_share = F.try_divide("view_count", "group_views").alias("view_share")
    return null_safe_join(top_videos, totals, group_keys).select(
        *group_keys, "place", "video_id", "video_title", "view_count", view_share
    )


def compute_share_trend(silver: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute each category's daily and rolling share of snapshots, filling in missing dates."""
    keys = ["category_id", "report_date"]
    daily_counts = materialize(
        silver.groupBy(
            "category_id", F.to_date("_batch_date").alias("report_date")
        ).agg(F.count("*").alias("snapshots"))
    )
    dates = build_calendar(daily_counts, "report_date").scalar()
    date_spine = (
        daily_counts.select("category_id")
        .distinct()
        .withColumn("report_date", F.explode(dates))
    )
    category_window = Window.partitionBy("category_id").orderBy("report_date")
    rolling_window = category_window.rowsBetween(1 - trailing_days, Window.currentRow)
    filled_counts = (
        null_safe_join(date_spine, daily_counts, keys, "left")
        .fillna(0, "snapshots")
        .withColumn("week_snapshots", F.sum("snapshots").over(rolling_window))
    )
    totals = filled_counts.groupBy("report_date").agg(
        F.sum("snapshots").alias("day_total"),
        F.sum("week_snapshots").alias("week_total"),
    )
    # The totals have one row per calendar date, so they are small enough to broadcast.
    return filled_counts.join(F.broadcast(totals), "report_date").select(
        *keys,
        "snapshots",
        F.try_divide("snapshots", "day_total").alias("day_share"),
        "week_snapshots",
        F.try_divide("week_snapshots", "week_total").alias("week_share"),
    )
