"""Data-quality audit queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.silver import (
    ITEM_FIELDS,
    check_stored_ids,
    overwrite_snapshots,
    upsert_snapshots,
)
from chartlake.quality import loads, profiles, values
from chartlake.sources.datasets import load
from chartlake.sources.lake import Lake


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts at each stage from bronze to silver, with one row per bronze date.

    Use it to diagnose a batch that is smaller than expected.
    """
    bronze = load(spark, data_dir, "bronze_responses")
    return loads.stage_counts(bronze, load(spark, data_dir, "video_snapshots"))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every load quality gate without failing the job.

    A failing row identifies a date that never landed or that silver would reject.
    """
    landed = load(spark, data_dir, "landed_files")
    return loads.quality_gates(landed, load(spark, data_dir, "bronze_responses"))


def stored_silver_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert pending corrections, then check the whole silver table for null video ids.

    Corrections bypass the quality gate applied to loads. Returns one row per date, plus a
    table-level total with a null date.
    """
    lake = Lake.fresh(spark)
    overwrite_snapshots(lake, load(spark, data_dir, "video_snapshots"))
    upsert_snapshots(lake, load(spark, data_dir, "snapshot_updates"))
    return check_stored_ids(lake.silver.read_registered(), strict)


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses with no videos, by date and cause."""
    return loads.failed_fetches(load(spark, data_dir, "landed_files"))


def daily_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pipeline health as one row per feed and date, with a ``healthy`` flag.

    A run can report success without loading any data, so row counts are checked as well as the
    run status.
    """
    return loads.compute_daily_health(
        load(spark, data_dir, "batch_runs"),
        load(spark, data_dir, "bronze_responses"),
        load(spark, data_dir, "video_snapshots"),
    )


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between bronze and silver.

    Each row is a video and date that is missing from one layer or has mismatched view counts.
    """
    bronze = load(spark, data_dir, "bronze_responses")
    return loads.reconcile(bronze, load(spark, data_dir, "video_snapshots"))


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write malformed values to the quarantine table and return them.

    Silver replaces them with 0 or null, so this table preserves the raw values.
    """
    bronze = load(spark, data_dir, "bronze_responses")
    return values.quarantine(Lake.fresh(spark), bronze, strict).read_registered()


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos whose duplicate records for a date have conflicting counts.

    Silver silently deduplicates them to one record. This reports the range of their view counts
    and any ties that view count alone could not resolve.
    """
    return values.duplicate_conflicts(load(spark, data_dir, "bronze_responses"))


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the old and new value of every field that the pending corrections would change.

    A merge replaces entire rows, so this audit table is the only record of their previous values.
    """
    silver = load(spark, data_dir, "video_snapshots")
    changes = values.build_change_log(silver, load(spark, data_dir, "snapshot_updates"))
    audit_table = Lake.fresh(spark).table("audit", "snapshot_changes", changes.schema)
    audit_table.append(changes)
    return audit_table.read_registered()


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and cardinality for each silver column and batch.

    A spike in nulls or a newly dominant value is often the first sign of an upstream change.
    """
    return profiles.profile_columns(
        load(spark, data_dir, "video_snapshots"), list(ITEM_FIELDS)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every JSON path and type in the landed files, by date.

    Rows flagged ``is_new`` will extend or conflict with the bronze schema on the next load.
    """
    return profiles.detect_schema_drift(load(spark, data_dir, "landed_files"))
