"""Query entry points that load a dataset and build a dimension or report."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import (
    categories,
    channels,
    charts,
    engagement,
    feeds,
    network,
    sketches,
    tags,
    videos,
)
from chartlake.sources.datasets import load
from chartlake.sources.lake import Lake


def current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the video dimension, with one row per video.

    Attributes that are null in the latest snapshot are forward-filled from earlier snapshots.
    """
    return _publish_gold_table(
        "dim_videos",
        videos.build_video_dimension(load(spark, data_dir, "video_snapshots")),
    )


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 dimension of channel titles.

    Use a point-in-time join for historical titles, or filter on ``is_current`` for the latest.
    """
    history = channels.build_title_history(load(spark, data_dir, "video_snapshots"))
    return _publish_gold_table("dim_channel_titles", history)


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views and likes gained between consecutive snapshots of each video."""
    return videos.compute_daily_growth(load(spark, data_dir, "video_snapshots"))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video and streak of consecutive batches on the chart."""
    return videos.find_trending_streaks(load(spark, data_dir, "video_snapshots"))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of new, retained, returning and dropped videos per batch."""
    return charts.compute_chart_turnover(load(spark, data_dir, "video_snapshots"))


def trending_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention curves for weekly cohorts of newly trending videos."""
    return charts.retention(load(spark, data_dir, "video_snapshots"))


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day rank changes, with one row per feed, date and video.

    Reads bronze because silver does not preserve chart order.
    """
    return charts.compute_rank_changes(load(spark, data_dir, "bronze_responses"))


def category_daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten videos per category, with their share of the category's views."""
    return categories.get_daily_top_videos(load(spark, data_dir, "video_snapshots"))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of snapshots over time.

    Every category has a row for every calendar date, so no gap filling is needed before plotting.
    """
    return categories.compute_share_trend(load(spark, data_dir, "video_snapshots"))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by total views, with cumulative view share.

    Unlike the gold channel table, this counts each video once regardless of how long it trends, and
    does not split renamed channels across rows.
    """
    return channels.build_leaderboard(load(spark, data_dir, "video_snapshots"))


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels that are linked by shared titles.

    Returns one row per channel. In groups with multiple channels, titles are ambiguous and
    ``channel_id`` is the only safe join key.
    """
    return channels.find_alias_groups(load(spark, data_dir, "video_snapshots"))


def related_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related channels per channel, based on chart co-occurrence."""
    return network.related_channels(load(spark, data_dir, "bronze_responses"))


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's degree and PageRank in the chart co-occurrence graph."""
    return network.channel_influence(load(spark, data_dir, "bronze_responses"))


def feed_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feeds into communities by video overlap.

    Returns one row per feed. Feeds with high overlap and no exclusive videos are candidates for
    removal from ingestion.
    """
    return feeds.find_feed_communities(load(spark, data_dir, "bronze_responses"))


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top twenty tags by video count, with the previous day's counts."""
    return tags.tag_trends(load(spark, data_dir, "bronze_responses"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tags account for at least 0.3% of tag uses across all dates."""
    return tags.find_frequent_tags(load(spark, data_dir, "bronze_responses"))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-aggregated metrics for every combination of month, category and definition.

    Distinct counts are non-additive, so dashboards need each grouping level precomputed.
    """
    return engagement.engagement_cube(load(spark, data_dir, "video_snapshots"))


def duration_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics by category and duration band."""
    return engagement.aggregate_by_duration_band(
        load(spark, data_dir, "video_snapshots")
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from publication to first chart appearance, per category."""
    return engagement.time_to_trend(load(spark, data_dir, "video_snapshots"))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video performance metrics by UTC publish weekday and hour."""
    return engagement.aggregate_by_publish_slot(
        load(spark, data_dir, "video_snapshots")
    )


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with an unusually high or low like rate."""
    return engagement.engagement_outliers(load(spark, data_dir, "video_snapshots"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels per category over a rolling seven-day window.

    The daily sketches are written to gold so that other periods can be queried without rescanning
    silver.
    """
    daily_sketches = sketches.daily_reach_sketches(
        load(spark, data_dir, "video_snapshots")
    )
    return sketches.estimate_rolling_reach(
        _publish_gold_table("daily_reach_sketches", daily_sketches)
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each snapshot count measure, per category."""
    return sketches.estimate_count_quantiles(load(spark, data_dir, "video_snapshots"))


def _publish_gold_table(name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a gold table in a new lake and read it back by its registered name."""
    table = Lake.fresh(rows.sparkSession).gold(name)
    table.overwrite(rows)
    return table.read_registered()
