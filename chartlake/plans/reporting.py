"""Star schema built from silver for dashboards: a snapshot fact table and three dimensions.

The channel dimension is SCD Type 2, with one row per title version. Each fact references the
version valid on its date, so reports can show either the point-in-time or the current title.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.channels import build_title_history
from chartlake.functions.measures import latest_known, total
from chartlake.functions.times import week_start
from chartlake.operators.batches import build_calendar
from chartlake.operators.gates import enforce_checks, build_check_results
from chartlake.operators.joins import LookupTable
from chartlake.operators.running import running
from chartlake.plans.silver import COUNTS
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import Table

FACT_TABLE = "fact_snapshots"
# Maps each dimension to its foreign key column in the fact table.
DIMENSION_KEYS = {
    "dim_video": "video_id",
    "dim_channel": "channel_key",
    "dim_date": "day",
}
# Surrogate key for facts with no channel, or whose channel had no known title as of their date.
UNKNOWN_CHANNEL_KEY = 0


def publish_model(lake: Lake, silver: DataFrame | None = None) -> dict[str, int]:
    """Overwrite and register the four star schema tables, and return their row counts.

    ``silver`` defaults to the lake's silver table. Channel surrogate keys are regenerated on every
    run. Raises ``DataQualityError`` unless each written fact matches exactly one row per dimension.
    """
    source_df = lake.silver.read() if silver is None else silver
    channels_df = materialize(build_channel_dimension(source_df))
    model_dfs = {
        "dim_video": build_video_dimension(source_df),
        "dim_channel": channels_df,
        "dim_date": build_date_dimension(source_df),
        FACT_TABLE: facts(source_df, channels_df),
    }
    names = list(model_dfs)
    row_counts = run_concurrently(
        lake.spark, lambda name: lake.gold(name).overwrite(model_dfs[name]).rows, names
    )
    enforce_checks(check_referential_integrity(lake))
    return dict(zip(names, row_counts))


def get_model_tables(lake: Lake) -> list[Table]:
    """Return the fact table followed by the dimension tables."""
    return [lake.gold(name) for name in (FACT_TABLE, *DIMENSION_KEYS)]


def read_model(lake: Lake) -> DataFrame:
    """Read the star schema through the catalog and join the facts to all three dimensions."""
    facts_df, videos_df, channels_df, dates_df = (
        table.read_registered() for table in get_model_tables(lake)
    )
    joined_df = facts_df.join(videos_df, "video_id").join(F.broadcast(dates_df), "day")
    return LookupTable(channels_df.drop("channel_id"), ["channel_key"]).join_to(
        joined_df
    )


def build_video_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per video with its first chart date and latest known attributes."""
    latest_attributes = map(
        latest_known, ["video_title", "category_id", "duration", "published_at"]
    )
    debut_date = F.min(F.to_date("_batch_date")).alias("debut_date")
    return silver.groupBy("video_id").agg(debut_date, *latest_attributes)


def build_channel_dimension(silver: DataFrame) -> DataFrame:
    """Build one surrogate-keyed row per channel title version, plus one for ``UNKNOWN_CHANNEL_KEY``."""
    current_title = F.max_by("title_then", "version_no").over(
        Window.partitionBy("channel_id")
    )
    history_df = build_title_history(silver).withColumnRenamed(
        "channel_title", "title_then"
    )
    versions_df = history_df.withColumn("title_now", current_title)
    keyed_df = running(
        versions_df, ["channel_id", "version_no"], sums={"channel_key": F.lit(1)}
    )
    unknown_df = silver.sparkSession.range(1).select(
        F.lit(UNKNOWN_CHANNEL_KEY).alias("channel_key")
    )
    return keyed_df.unionByName(unknown_df, allowMissingColumns=True)


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per date from the first batch to the last, including dates with no data."""
    dates_df = build_calendar(silver, F.to_date("_batch_date")).select(
        F.explode("days").alias("day")
    )
    return dates_df.withColumns(
        {
            "_batch_date": F.col("day").cast("string"),
            "year": F.year("day"),
            "month": F.month("day"),
            "week_start": week_start("day"),
            "iso_weekday": F.weekday("day") + 1,
        }
    )


def facts(silver: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Build one fact row per snapshot with its counts and dimension keys.

    Channel versions are resolved once per channel and day.
    """
    day = F.col("day")
    snapshots_df = silver.select(
        "video_id", F.to_date("_batch_date").alias("day"), "channel_id", *COUNTS
    )
    valid_versions_df = (
        snapshots_df.select("channel_id", "day")
        .distinct()
        .join(channels_df, "channel_id")
        .filter(
            (F.col("valid_from") <= day)
            & (F.col("is_current") | (day < F.col("valid_to")))
        )
    )
    key_lookup = LookupTable(
        valid_versions_df.select("channel_id", "day", "channel_key"),
        ["channel_id", "day"],
    )
    return key_lookup.join_to(snapshots_df, "left").fillna(
        UNKNOWN_CHANNEL_KEY, "channel_key"
    )


def check_referential_integrity(lake: Lake) -> DataFrame:
    """For each dimension, count the stored facts that do not match exactly one dimension row."""
    facts_df, *dimension_dfs = (table.read() for table in get_model_tables(lake))
    checks = []
    for (name, key), dimension_df in zip(DIMENSION_KEYS.items(), dimension_dfs):
        fact_counts_df = facts_df.groupBy(key).agg(F.count("*").alias("facts"))
        unique_keys_df = dimension_df.groupBy(key).count().filter(F.col("count") == 1)
        violations_df = fact_counts_df.join(unique_keys_df, key, "left_anti").agg(
            total("facts").alias("observed")
        )
        checks.append(
            build_check_results(
                violations_df, f"one_row_in_{name}", F.col("observed") == 0
            )
        )
    return reduce(DataFrame.unionByName, checks)
