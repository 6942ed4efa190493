"""Gold layer: four reporting tables aggregated from the full silver table.

Counts are of snapshots, not distinct videos: a video that trends on three dates is counted three
times. Engagement is the unweighted mean of the snapshots' rates, not a ratio of sums.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import year_month
from chartlake.operators.joins import LookupTable
from chartlake.plans.lineage import stamp_lineage
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake

CHANNEL_COLUMNS = ["channel_id", "channel_title"]


def channel_stats(silver: DataFrame) -> DataFrame:
    """Aggregate snapshot count, views, likes and engagement by channel ID and title.

    A renamed channel has one row per title.
    """
    return silver.groupBy(*CHANNEL_COLUMNS).agg(
        F.count("video_id").alias("total_videos"),
        _total_views(),
        F.sum("like_count").alias("total_likes"),
        F.expr("sum(view_count) DIV count(view_count)").alias("avg_views_per_video"),
        _mean_engagement(),
    )


def monthly_trends(silver: DataFrame) -> DataFrame:
    """Aggregate snapshot count, views and engagement by category and month.

    Uses the month a video was published, not the month it trended.
    """
    monthly_stats = silver.groupBy(
        "published_year", "published_month", "category_id"
    ).agg(F.count("video_id").alias("video_count"), _total_views(), _mean_engagement())
    return monthly_stats.withColumn(
        "year_month", year_month("published_year", "published_month")
    )


def category_stats(silver: DataFrame) -> DataFrame:
    """Aggregate snapshot count, total views and average views, likes and engagement by category."""
    return silver.groupBy("category_id").agg(
        F.count("video_id").alias("total_videos"),
        F.avg("view_count").alias("avg_views"),
        F.avg("like_count").alias("avg_likes"),
        _mean_engagement(),
        _total_views(),
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate video count, exact distinct channel count, views and engagement by batch date."""
    return silver.groupBy("_batch_date").agg(
        F.count("video_id").alias("videos_processed"),
        F.count_distinct("channel_id").alias("unique_channels"),
        _total_views(),
        _mean_engagement(),
    )


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_top_channels": channel_stats,
    "gold_trending_monthly": monthly_trends,
    "gold_category_stats": category_stats,
    "gold_daily_summary": daily_summary,
}


def publish_gold(
    lake: Lake,
    silver: DataFrame | None = None,
    names: tuple[str, ...] = tuple(GOLD_TABLES),
) -> dict[str, int]:
    """Rebuild and register gold tables, and return their row counts.

    ``silver`` defaults to the lake's silver table. Each gold table scans only the few columns it
    needs, which is cheaper than caching silver for all four.
    """
    source = lake.silver.read() if silver is None else silver
    now = datetime.now(UTC)

    def rebuild_table(name: str) -> int:
        gold_df = stamp_lineage(GOLD_TABLES[name](source), "gold", now)
        return lake.gold(name).overwrite(gold_df).rows

    return dict(zip(names, run_concurrently(lake.spark, rebuild_table, names)))


def refresh_channel_stats(
    lake: Lake, silver: DataFrame, changed_rows: DataFrame
) -> int:
    """Incrementally refresh the gold channel table after a merge, and return its row count.

    ``changed_rows`` holds the snapshots that the merge wrote and those it replaced. Only their
    groups are recomputed from the merged ``silver``; groups with no remaining rows are removed.
    """
    table = lake.gold("gold_top_channels")
    affected = LookupTable(
        changed_rows.select(*CHANNEL_COLUMNS).distinct(), CHANNEL_COLUMNS
    )
    refreshed = stamp_lineage(
        channel_stats(affected.join_to(silver, "left_semi")), "gold"
    )
    return table.overwrite(
        affected.join_to(table.read(), "left_anti").unionByName(refreshed)
    ).rows


def _total_views() -> Column:
    return F.sum("view_count").alias("total_views")


def _mean_engagement() -> Column:
    return F.avg("engagement_rate").alias("avg_engagement_rate")
