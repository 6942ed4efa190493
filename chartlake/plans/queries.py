"""Run the lake's jobs on a dataset. Jobs that write use a fresh lake and read the result back."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import DataQualityError
from chartlake.functions.measures import total
from chartlake.operators.batches import filter_batch, latest_batch
from chartlake.operators.joins import upsert
from chartlake.plans import daily, gold, maintenance, reporting, runbook, silver
from chartlake.session import run_concurrently
from chartlake.sources import schemas
from chartlake.sources.datasets import LISTING_TIME, load, restore_raw_zone
from chartlake.sources.lake import Lake
from chartlake.sources.raw_zone import RawZone, filter_valid_date_files
from chartlake.sources.scratch import materialize
from chartlake.storage.inventory import expired_files

_GOLD_GROUPS = {
    "gold_top_channels": ("channel_id", "channel_title", "total_videos"),
    "gold_trending_monthly": ("year_month", "category_id", "video_count"),
    "gold_category_stats": ("category_id", None, "total_videos"),
    "gold_daily_summary": ("_batch_date", None, "videos_processed"),
}


def refine_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from all bronze data and return it.

    Raw strings are cast to typed values and deduplicated to one snapshot per video and batch date.
    Dates that fail the null ID check are logged and skipped.
    """
    lake = Lake.fresh(spark)
    silver.refine_silver(lake, load(spark, data_dir, "bronze_responses"))
    silver_df = lake.silver.read_registered().select(
        *lake.silver.current_schema().names
    )
    return silver_df.drop("_silver_processed_at", "_layer")


def merge_silver_batch(
    spark: SparkSession, data_dir: str, batch_date: str | None = None
) -> DataFrame:
    """Merge one bronze batch (the latest by default) into an existing silver table.

    Returns every silver row after the merge, with an ``outcome`` column indicating whether it was
    updated, inserted or left unchanged.
    """
    lake = Lake.fresh(spark)
    history_df = load(spark, data_dir, "video_snapshots")
    responses_df = load(spark, data_dir, "bronze_responses")
    silver.overwrite_snapshots(lake, history_df)
    target_date = batch_date or responses_df.agg(F.max("_batch_date")).first()[0]
    batch_df = filter_batch(responses_df, target_date)
    rejected_dates = silver.refine_silver(lake, batch_df).rejected
    source_keys_df = silver.extract_item_fields(batch_df, ["video_id"]).filter(
        F.lit(not rejected_dates)
    )
    silver_df = lake.silver.read_registered().select(
        *silver.KEY, *silver.COUNTS, "engagement_rate"
    )
    return silver.label_merge_outcomes(
        silver_df, filter_batch(history_df, target_date), source_keys_df
    )


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending corrections into silver and return the full table.

    The first merge creates the table and the second applies the corrections. The returned year and
    month identify each row's partition after the upsert.
    """
    lake = Lake.fresh(spark)
    lake.silver.merge(_load_silver_snapshots(spark, data_dir), silver.KEY)
    silver.upsert_snapshots(lake, load(spark, data_dir, "snapshot_updates"))
    value_columns = [name for name in silver.ITEM_FIELDS if name not in silver.KEY]
    return lake.silver.read_registered().select(
        *silver.KEY, *value_columns, *lake.silver.partition_by
    )


def gold_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and averages by channel ID and title.

    The result is unranked. For a ranking that counts each video and channel once, use
    ``channel_leaderboard``.
    """
    return gold.channel_stats(_load_silver_snapshots(spark, data_dir))


def gold_trending_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by category and publication month.

    Shows how the chart is split between recent and older videos.
    """
    return gold.monthly_trends(_load_silver_snapshots(spark, data_dir))


def gold_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average snapshot metrics by category.

    Outliers skew these averages upward; use ``approx_view_quantiles`` for typical values.
    """
    return gold.category_stats(_load_silver_snapshots(spark, data_dir))


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and engagement metrics for each batch.

    A sudden change between consecutive dates usually indicates an incomplete load.
    """
    return gold.daily_summary(_load_silver_snapshots(spark, data_dir))


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four gold tables and register them in the catalog.

    Returns a union of their shared measures so that totals can be compared across tables.
    """
    lake = Lake.fresh(spark)
    gold.publish_gold(lake, _load_silver_snapshots(spark, data_dir))
    gold_dfs = [
        lake.gold(name)
        .read_registered()
        .select(
            F.lit(name).alias("gold_table"),
            F.col(first_key).alias("group_1"),
            (F.col(second_key) if second_key else F.lit(None)).alias("group_2"),
            F.col(count_column).alias("videos"),
            "total_views",
            "avg_engagement_rate",
        )
        for name, (first_key, second_key, count_column) in _GOLD_GROUPS.items()
    ]
    return reduce(DataFrame.unionByName, gold_dfs)


def publish_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver for dashboards as a fact table with video, channel and date dimensions.

    Returns every fact row with both its point-in-time and current channel title.
    """
    lake = Lake.fresh(spark)
    reporting.publish_model(lake, load(spark, data_dir, "video_snapshots"))
    channel_columns = [
        "channel_key",
        "channel_id",
        "version_no",
        "title_then",
        "title_now",
    ]
    return reporting.read_model(lake).select(
        *silver.KEY, *channel_columns, "debut_date", *silver.COUNTS
    )


def refresh_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending corrections to the gold channel table and return it.

    To avoid a full rebuild, only the old and new groups of each corrected row are
    re-aggregated.
    """
    lake = Lake.fresh(spark)
    existing_df = _load_silver_snapshots(spark, data_dir)
    gold.publish_gold(lake, existing_df, names=("gold_top_channels",))
    corrections_df = load(spark, data_dir, "snapshot_updates").dropna(subset="video_id")
    updates_df = materialize(
        silver.add_silver_columns(silver.deduplicate_snapshots(corrections_df))
    )
    replaced_df = existing_df.join(updates_df, silver.KEY, "left_semi")
    gold.refresh_channel_stats(
        lake,
        upsert(existing_df, updates_df, silver.KEY),
        updates_df.unionByName(replaced_df),
    )
    return lake.gold("gold_top_channels").read_registered().drop("_gold_updated_at")


def maintain_layout(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_TIME
) -> DataFrame:
    """Cluster silver, compact gold, and record the files eligible for deletion.

    Returns one row per table with its row count and total views after maintenance, plus the count
    and size of its expired files.
    """
    lake = Lake.fresh(spark)
    silver.overwrite_snapshots(lake, load(spark, data_dir, "video_snapshots"))
    gold.publish_gold(lake)
    inventory_df = load(spark, data_dir, "lake_files")
    live_files_df = load(spark, data_dir, "live_files")
    maintenance.maintain_layout(
        lake, expired=expired_files(inventory_df, live_files_df, as_of)
    )

    view_count_columns = [(lake.silver, "view_count")]
    view_count_columns += [
        (lake.gold(name), "total_views") for name in gold.GOLD_TABLES
    ]
    stats_dfs = [
        table.read_registered().agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(column).alias("total_views"),
        )
        for table, column in view_count_columns
    ]
    expired_by_table = (
        maintenance.get_expired_files_table(lake)
        .read_registered()
        .groupBy("table_name")
    )
    expired_stats_df = expired_by_table.agg(
        F.count("*").alias("expired_files"), total("size_bytes").alias("expired_bytes")
    )
    return (
        reduce(DataFrame.unionByName, stats_dfs)
        .join(expired_stats_df, "table_name", "left")
        .fillna(0)
    )


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline for the latest landed date on top of existing history.

    Returns the published gold daily summary, or an empty DataFrame if a data quality check stops
    the run.
    """
    lake = Lake.fresh(spark)
    raw = _restore_latest_batch(lake, data_dir)
    silver.overwrite_snapshots(lake, load(spark, data_dir, "video_snapshots"))
    if not _try_run_latest_batch(lake, raw):
        return gold.daily_summary(lake.silver.read(partitions=[]))
    return lake.gold("gold_daily_summary").read_registered().drop("_gold_updated_at")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an entire lake from the landed files.

    Returns one row per batch folder with its load status and metrics.
    """
    lake = Lake.fresh(spark)
    return daily.backfill(lake, restore_raw_zone(lake, data_dir))


def catch_up_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from an outage by loading landed dates that are missing or incomplete in silver.

    Returns one row per landed date with the rows written and the resulting bronze and silver totals.
    """
    lake = Lake.fresh(spark)
    responses_df = load(spark, data_dir, "bronze_responses")
    setup_tasks = [
        lambda: silver.overwrite_snapshots(
            lake, load(spark, data_dir, "video_snapshots")
        ),
        lambda: lake.bronze.append(responses_df, responses_df.schema),
        lambda: restore_raw_zone(lake, data_dir),
    ]
    run_concurrently(spark, lambda task: task(), setup_tasks)
    return daily.catch_up(lake, lake.raw_zone())


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a run that stopped after the silver stage by rerunning its batch date.

    Returns the silver rows with the number of matching bronze items for each. Only that count
    reflects the second run.
    """
    lake = Lake.fresh(spark)
    raw = _restore_latest_batch(lake, data_dir)
    _try_run_latest_batch(lake, raw, last_stage="silver")
    _try_run_latest_batch(lake, raw)
    return silver.count_bronze_items_per_snapshot(lake)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of one table per layer, reading through the catalog.

    The tables are written and registered first. A count of zero means that the layer is empty or
    its partitions are not visible to SQL users.
    """
    lake = Lake.fresh(spark)
    bronze_table = lake.table(
        "bronze", "bronze_raw", schemas.BRONZE_RESPONSE, ("_batch_date",)
    )
    bronze_table.append(load(spark, data_dir, "bronze_responses"))
    silver.overwrite_snapshots(lake, load(spark, data_dir, "video_snapshots"))
    gold.publish_gold(lake, names=("gold_top_channels",))
    return runbook.layer_row_counts(
        {
            "bronze": bronze_table.read_registered(),
            "silver": lake.silver.read_registered(),
            "gold_channels": lake.gold("gold_top_channels").read_registered(),
        }
    )


def latest_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver freshness as a single row with the latest batch date and its row count."""
    return runbook.latest_batch_summary(load(spark, data_dir, "video_snapshots"))


def latest_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current trending chart: the latest batch's snapshots with all silver columns."""
    return latest_batch(_load_silver_snapshots(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten snapshots by view count, with their videos and batch dates."""
    return runbook.top_videos(_load_silver_snapshots(spark, data_dir))


def _load_silver_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.add_silver_columns(load(spark, data_dir, "video_snapshots"))


def _restore_latest_batch(lake: Lake, data_dir: str) -> RawZone:
    landed_df = load(lake.spark, data_dir, "landed_files")
    latest_date = filter_valid_date_files(landed_df).agg(F.max("batch_date")).first()[0]
    lake.raw_zone().restore(landed_df.filter(F.col("batch_date") == F.lit(latest_date)))
    return lake.raw_zone()


def _try_run_latest_batch(
    lake: Lake, raw: RawZone, last_stage: str = daily.STAGES[-1]
) -> bool:
    """Run the latest batch and return whether its quality checks passed. Other errors propagate."""
    latest_date = max(raw.batch_dates(), default=None)
    try:
        daily.run_batch(
            lake.spark, raw.root, lake.root, latest_date, lake.database.name, last_stage
        )
    except daily.StageFailed as exc:
        if isinstance(exc.reason, DataQualityError):
            return False
        raise
    return True
