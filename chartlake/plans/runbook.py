"""Daily operational health checks and reports for the lake."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.plans.bronze import read_bronze
from chartlake.plans.gold import GOLD_TABLES, channel_stats
from chartlake.plans.reporting import get_model_tables
from chartlake.plans.silver import check_stored_ids
from chartlake.sources.lake import Lake


def register_layers(lake: Lake) -> None:
    """Register the existing bronze, silver and gold tables in a session with an empty catalog."""
    if lake.bronze.has_partitions():
        lake.bronze.register()
    for table in (lake.silver, *map(lake.gold, GOLD_TABLES), *get_model_tables(lake)):
        if table.exists():
            table.register()


def build_daily_reports(lake: Lake) -> list[DataFrame]:
    """Build the row count, freshness, top video and null ID reports. Missing tables count as empty."""
    silver_df = lake.silver.read()
    channels_df = (
        lake.gold("gold_top_channels")
        .with_schema(channel_stats(silver_df).schema)
        .read()
    )
    layers = {
        "bronze": read_bronze(lake),
        "silver": silver_df,
        "gold_channels": channels_df,
    }
    null_ids_df = check_stored_ids(silver_df).filter(
        F.isnull("_batch_date") | ~F.col("passed")
    )
    return [
        layer_row_counts(layers),
        latest_batch_summary(silver_df),
        top_videos(silver_df),
        null_ids_df,
    ]


def layer_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each labelled table as (layer, rows)."""
    count_dfs = [
        df.agg(F.lit(layer).alias("layer"), F.count("*").alias("rows"))
        for layer, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def latest_batch_summary(silver_df: DataFrame) -> DataFrame:
    """Return the latest batch date and its snapshot count in a single scan, or (null, 0) if empty."""
    batch_counts_df = silver_df.groupBy("_batch_date").count()
    return batch_counts_df.agg(
        F.max("_batch_date").alias("latest_batch"),
        F.zeroifnull(F.max_by("count", "_batch_date")).alias("videos_in_latest_batch"),
    )


def top_videos(silver_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-viewed snapshots across all dates. A video may appear more than once."""
    sort_order = [F.desc("view_count"), "video_id", "_batch_date"]
    top_k_df = silver_df.orderBy(*sort_order).limit(k)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "video_id",
        "_batch_date",
        "video_title",
        "channel_title",
        "view_count",
        "engagement_rate",
    )
