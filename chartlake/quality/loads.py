"""Load audits: run status, quality gates and bronze-to-silver reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.measures import total
from chartlake.functions.times import parse_batch_date
from chartlake.operators.batches import build_calendar, filter_matching_batches
from chartlake.operators.gates import check_not_empty, build_check_results
from chartlake.operators.joins import salted_join
from chartlake.plans.silver import KEY, extract_item_fields, parse_items
from chartlake.sources.raw_zone import filter_valid_date_files, is_blank, parse_records


def compute_bronze_counts(bronze: DataFrame) -> DataFrame:
    """Count responses (total, corrupt, without items) and items (total, null id) per batch date."""
    item_count = F.zeroifnull(F.array_size("items.id"))
    non_null_id_count = F.array_size(F.array_compact("items.id"))
    return bronze.groupBy("_batch_date").agg(
        F.count("*").alias("bronze_rows"),
        F.count("_corrupt_record").alias("corrupt_rows"),
        F.count_if(item_count == 0).alias("itemless_rows"),
        total(item_count).alias("exploded_rows"),
        total(item_count - non_null_id_count).alias("null_id_rows"),
    )


def stage_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Extend ``compute_bronze_counts`` with row counts after deduplication and the silver merge.

    Items with a null id deduplicate to one row and cause the merge to reject their batch date.
    """
    incoming = (
        extract_item_fields(bronze, ["video_id"])
        .dropna()
        .withColumn("stored", F.lit(False))
    )
    stored = filter_matching_batches(silver, bronze).select(
        *KEY, F.lit(True).alias("stored")
    )
    key_counts = (
        incoming.unionByName(stored)
        .groupBy(KEY)
        .agg(
            F.bool_or(~F.col("stored")).alias("incoming"),
            F.bool_or("stored").alias("stored"),
        )
        .groupBy("_batch_date")
        .agg(
            F.count_if("incoming").alias("incoming"),
            F.count_if("stored").alias("stored"),
            F.count("*").alias("either"),
        )
    )
    bronze_counts = compute_bronze_counts(bronze)
    is_rejected = F.col("null_id_rows") > 0
    return (
        bronze_counts.join(key_counts, "_batch_date", "left")
        .fillna(0)
        .select(
            *bronze_counts.columns,
            (F.col("incoming") + is_rejected.cast("int")).alias("deduplicated_rows"),
            F.when(is_rejected, F.col("stored"))
            .otherwise(F.col("either"))
            .alias("stored_rows"),
        )
    )


def quality_gates(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Evaluate the three load quality gates without raising on failure.

    Returns (check_name, batch_date, observed, passed). Every date between the first and the last
    landed folder is expected to have files.
    """
    file_counts = landed.groupBy("batch_date").agg(F.count("*").alias("observed"))
    calendar = build_calendar(file_counts, parse_batch_date("batch_date"))
    expected = calendar.select(
        F.explode(F.col("days").cast("array<string>")).alias("batch_date")
    )
    daily_counts = expected.join(file_counts, "batch_date", "left").fillna(0)
    null_ids = compute_bronze_counts(bronze).select("_batch_date", "null_id_rows")
    checks = [
        build_check_results(daily_counts, "landing_present", F.col("observed") > 0),
        check_not_empty(bronze, "bronze").withColumn("batch_date", F.lit(None)),
        build_check_results(
            null_ids.toDF(*daily_counts.columns),
            "video_id_not_null",
            F.col("observed") == 0,
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def failed_fetches(landed: DataFrame) -> DataFrame:
    """Count responses with no videos, and the affected feeds, by landed date and cause.

    ``problem`` is 'api_error' for any response with an error (``error_code`` is its code as a
    string, if present), 'corrupt', 'blank_file' or 'empty_chart'. These files pass the landing
    gate, so an exhausted quota would otherwise show up only as an unusually small silver batch.
    """
    # A blank file contains no response, so substitute an empty JSON object.
    filled_body = F.when(is_blank("body"), "{}").otherwise(F.col("body"))
    bodies = filter_valid_date_files(landed).withColumns(
        {"blank": is_blank("body"), "body": filled_body}
    )
    # A field parsed as STRING keeps its raw JSON regardless of its type.
    schema = StructType.fromDDL(
        "feedId STRING, error STRING, items ARRAY<STRUCT<id: STRING>>"
    )
    problem = (
        F.when(F.array_size("items") > 0, None)
        .when(F.isnotnull("error"), "api_error")
        .when(F.isnotnull("_corrupt_record"), "corrupt")
        .when(F.col("blank"), "blank_file")
        .otherwise("empty_chart")
    )
    # Drop successful responses after aggregating. Filtering earlier would parse the files twice.
    return (
        parse_records(bodies, schema)
        .withColumn("problem", problem)
        .groupBy(
            "batch_date",
            "problem",
            F.get_json_object("error", "$.code").alias("error_code"),
        )
        .agg(
            F.count("problem").alias("responses"),
            F.count_distinct("feedId").alias("feeds"),
        )
        .filter(F.col("responses") > 0)
    )


def compute_daily_health(
    runs: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report run state, bronze and silver counts, and a health flag per feed and bronze date."""
    join_keys = ["feed_id", "_batch_date"]
    dates = bronze.agg(F.collect_set("_batch_date")).scalar()
    expected = (
        runs.select("feed_id").distinct().withColumn("_batch_date", F.explode(dates))
    )
    run_state = (
        F.when(F.bool_or(F.col("status") == "Succeeded"), "succeeded")
        .when(F.bool_or(F.col("status") == "InProgress"), "running")
        .otherwise("failed")
    )
    batch_runs = runs.withColumnRenamed("batch_date", "_batch_date")
    run_states = batch_runs.groupBy(join_keys).agg(run_state.alias("run_state"))
    response_counts = bronze.groupBy(join_keys).agg(F.count("*").alias("bronze_rows"))
    silver_keys = filter_matching_batches(silver, bronze).select(
        *KEY, F.lit(True).alias("stored")
    )
    bronze_keys = (
        extract_item_fields(bronze, ["video_id"], keep=["feed_id"]).dropna().distinct()
    )
    video_counts = (
        salted_join(bronze_keys, silver_keys, KEY, "left")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("bronze_videos"),
            F.count("stored").alias("silver_videos"),
        )
    )
    is_healthy = (
        (F.col("run_state") == "succeeded")
        & (F.col("bronze_rows") > 0)
        & (F.col("silver_videos") == F.col("bronze_videos"))
    )
    return (
        expected.join(run_states, join_keys, "left")
        .join(response_counts, join_keys, "left")
        .join(video_counts, join_keys, "left")
        .fillna(
            {
                "run_state": "missing",
                "bronze_rows": 0,
                "bronze_videos": 0,
                "silver_videos": 0,
            }
        )
        .withColumn("healthy", is_healthy)
        .withColumnRenamed("_batch_date", "batch_date")
    )


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find keys on bronze's batch dates that are missing from a layer or have mismatched views."""
    items = parse_items(bronze, ["video_id", "view_count"]).dropna(subset="video_id")
    max_views = items.groupBy(KEY).agg(F.max("view_count").alias("bronze_views"))
    stored = filter_matching_batches(silver, bronze).withColumnRenamed(
        "view_count", "silver_views"
    )
    finding = (
        F.when(F.isnull("silver_views"), "missing_in_silver")
        .when(F.isnull("bronze_views"), "missing_in_bronze")
        .otherwise("views_differ")
    )
    return (
        max_views.join(stored, KEY, "full")
        .filter(~F.equal_null("bronze_views", "silver_views"))
        .select(*KEY, finding.alias("finding"), "bronze_views", "silver_views")
    )
