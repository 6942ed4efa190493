"""File layout jobs and storage reports for a dataset."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import LookupTable, null_safe_join
from chartlake.plans.maintenance import CLUSTER_COLUMNS, cluster_silver, silver_curve
from chartlake.plans.silver import KEY, add_silver_columns, overwrite_snapshots
from chartlake.sources.datasets import LISTING_TIME, load
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.storage import inventory, layout
from chartlake.storage.skipping import count_files_per_lookup


def expired_files(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_TIME
) -> DataFrame:
    """Return the files that are safe to delete.

    These are silver or gold files that no table has referenced for over a week.
    """
    listing_df = load(spark, data_dir, "lake_files")
    live_df = load(spark, data_dir, "live_files")
    return inventory.expired_files(listing_df, live_df, as_of)


def storage_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage per layer, as a first check when space runs low."""
    return inventory.storage_by_layer(load(spark, data_dir, "lake_files"))


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live, dead and missing files in each table directory.

    Too many live files call for compaction, dead files for cleanup, and missing files for a restore.
    """
    listing_df = load(spark, data_dir, "lake_files")
    live_df = load(spark, data_dir, "live_files")
    return inventory.storage_audit(listing_df, live_df)


def zorder_silver(
    spark: SparkSession, data_dir: str, rows_per_file: int = layout.ROWS_PER_FILE
) -> DataFrame:
    """Z-order the silver table so that filters on channel, video or publish date can skip files.

    Returns one row per snapshot, with its Z-value and the number of the file that contains
    it.
    """
    lake = Lake.fresh(spark)
    table = lake.silver
    overwrite_snapshots(lake, load(spark, data_dir, "video_snapshots"))
    cluster_silver(lake, rows_per_file)

    zorder_df = silver_curve(lake).locate(table.read_with_files())
    file_ranges_df = zorder_df.groupBy(*table.partition_by, "_file").agg(
        F.min("z_value").alias("first"), F.max("z_value").alias("last")
    )
    zorder_window = Window.partitionBy(*table.partition_by).orderBy(
        "first", "last", "_file"
    )
    file_numbers_df = file_ranges_df.select(
        "_file", F.row_number().over(zorder_window).alias("file_no")
    )
    joined_df = LookupTable(file_numbers_df, ["_file"]).join_to(zorder_df)
    return joined_df.select(
        *KEY,
        "channel_id",
        "published_date",
        F.col("channel_id_bucket").alias("channel_bucket"),
        F.col("video_id_bucket").alias("video_bucket"),
        F.col("published_date_bucket").alias("date_bucket"),
        "z_value",
        "file_no",
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that daily loads leave in the silver table.

    The table is first written with separate files for each batch. Returns one row per partition,
    with summary statistics and file counts before and after compaction.
    """
    table = Lake.fresh(spark).silver
    table.swap_in(
        layout.repartition_by_batch_date(
            add_silver_columns(load(spark, data_dir, "video_snapshots"))
        )
    )

    partition_columns = list(table.partition_by)
    grouped = table.read_with_files().groupBy(partition_columns)
    before_df = materialize(
        grouped.agg(F.count_distinct("_file").alias("files_before"))
    )
    layout.compact(table)
    after_df = (
        table.read_with_files()
        .groupBy(partition_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("video_id").alias("video_count"),
            F.sum("view_count").alias("total_views"),
            F.count_distinct("_file").alias("files_after"),
        )
    )
    return null_safe_join(after_df, before_df, partition_columns).select(
        *partition_columns,
        "row_count",
        "video_count",
        "total_views",
        "files_before",
        "files_after",
    )


def data_skipping_report(
    spark: SparkSession, data_dir: str, rows_per_file: int = layout.ROWS_PER_FILE
) -> DataFrame:
    """Compare the files read per lookup before and after clustering the silver table.

    Returns one row per layout and lookup column. The clustered layout is the one that maintenance
    writes. Both layouts use the same ``rows_per_file``, so any difference is due to row order
    alone. There is no difference if each monthly partition fits in one file.
    """
    lake = Lake.fresh(spark)
    silver_df = add_silver_columns(load(spark, data_dir, "video_snapshots"))

    def measure_skipping(layout_name: str) -> DataFrame:
        report_df = count_files_per_lookup(lake.silver, CLUSTER_COLUMNS)
        return report_df.select(F.lit(layout_name).alias("layout"), "*")

    file_count = max(math.ceil(silver_df.count() / rows_per_file), 1)
    load_order = [*lake.silver.partition_by, "_batch_date", F.xxhash64("video_id")]
    lake.silver.swap_in(silver_df.repartitionByRange(file_count, *load_order))
    before_df = measure_skipping("load_order")
    cluster_silver(lake, rows_per_file)
    return before_df.unionByName(measure_skipping("clustered"))
