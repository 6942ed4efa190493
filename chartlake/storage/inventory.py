"""Reports over a storage listing (path, layer, table_name, size_bytes, changed_at).

Throughout this module, ``live_df`` has a ``path`` column listing the current tables' data files.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.measures import total
from chartlake.functions.text import parent_folder

EXPIRING_LAYERS = ("silver", "gold")
RETENTION = timedelta(hours=168)
TARGET_FILE_BYTES = 128 * 1024 * 1024


def expired_files(
    listing_df: DataFrame,
    live_df: DataFrame,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return the unreferenced silver and gold files that are older than ``retention``.

    Raw and bronze files are the lake's source of truth and never expire. Nothing is deleted.
    """
    candidates_df = listing_df.filter(
        F.col("layer").isin(*EXPIRING_LAYERS)
        & (F.col("changed_at") < F.lit(as_of - retention))
    )
    unreferenced_df = candidates_df.join(
        live_df.select("path").distinct(), "path", "left_anti"
    )
    return unreferenced_df.select(
        "path", "layer", "table_name", "size_bytes", "changed_at"
    )


def storage_by_layer(listing_df: DataFrame) -> DataFrame:
    """Return each layer's file count, size in bytes and share of total bytes."""
    layer_totals_df = listing_df.groupBy("layer").agg(
        F.count("*").alias("files"), total("size_bytes").alias("bytes")
    )
    total_bytes = listing_df.agg(F.sum("size_bytes")).scalar()
    return layer_totals_df.withColumn("byte_share", F.try_divide("bytes", total_bytes))


def storage_audit(
    listing_df: DataFrame,
    live_df: DataFrame,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Report each table folder's live, dead and missing files, and whether it needs compaction."""
    listed_df = listing_df.filter(F.col("layer") != "raw").select(
        "path", "size_bytes", F.lit(True).alias("listed")
    )
    referenced_df = (
        live_df.select("path").distinct().withColumn("referenced", F.lit(True))
    )
    is_live = F.col("listed") & F.col("referenced")
    is_dead = F.isnull("referenced")
    folder_stats_df = (
        listed_df.join(referenced_df, "path", "full")
        .groupBy(parent_folder("path").alias("folder"))
        .agg(
            F.count_if(is_live).alias("live_count"),
            total(F.when(is_live, F.col("size_bytes"))).alias("live_bytes"),
            F.count_if(is_dead).alias("dead_count"),
            total(F.when(is_dead, F.col("size_bytes"))).alias("dead_bytes"),
            F.count_if(F.isnull("listed")).alias("missing_count"),
        )
    )
    size_based_count = F.ceil(F.col("live_bytes") / target_file_bytes)
    target_files = F.greatest(size_based_count, F.least("live_count", F.lit(1)))
    return folder_stats_df.withColumns(
        {
            "target_files": target_files,
            "needs_compaction": F.col("live_count") > target_files,
        }
    )
