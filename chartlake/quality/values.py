"""Audits for values silently changed or dropped by type casting, deduplication and merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.errors import DataQualityError
from chartlake.functions.text import parse_count
from chartlake.functions.times import format_utc, parse_utc
from chartlake.operators.batches import collect_distinct_dates
from chartlake.operators.shaping import select_nested_fields
from chartlake.plans.bronze import latest_ingests
from chartlake.plans.silver import (
    COUNTS,
    ITEM_FIELDS,
    KEY,
    deduplicate_snapshots,
    parse_items,
)
from chartlake.sources.lake import Lake
from chartlake.sources.tables import Table

# Item fields to validate, as a mapping from leaf name to nested path.
_CHECKED_FIELDS = {
    ITEM_FIELDS[column].rpartition(".")[2]: ITEM_FIELDS[column]
    for column in ["video_id", "published_at", *COUNTS]
}


def find_invalid_values(bronze: DataFrame) -> DataFrame:
    """Return one row per null id and per non-null count or timestamp that fails to parse."""
    # Prune nested fields first to keep long text fields out of both the scan and the shuffle.
    pruned = bronze.withColumn("items", select_nested_fields("items", _CHECKED_FIELDS))
    items = latest_ingests(pruned).select(
        "response_id", "_batch_date", F.posexplode("items").alias("index", "item")
    )
    return items.select(
        "response_id",
        (F.col("index") + 1).alias("item_position"),
        F.inline(F.array(*map(_invalid_field_struct, _CHECKED_FIELDS))),
        F.col("item.id").alias("video_id"),
        "_batch_date",
    ).dropna(subset="field")


def quarantine(lake: Lake, bronze: DataFrame, strict: bool = False) -> Table:
    """Write invalid values to the quarantine table, overwriting the partitions for these batches.

    With ``strict``, any invalid value fails the job after the write, so the table can be inspected.
    """
    invalid_values = find_invalid_values(bronze)
    table = lake.table("audit", "quarantine", invalid_values.schema, ("_batch_date",))
    partitions = [(batch_date,) for batch_date in collect_distinct_dates(bronze)]
    invalid_count = table.overwrite_partitions(invalid_values, stale=partitions).rows
    if strict and invalid_count:
        raise DataQualityError(
            f"{invalid_count} faulty values are listed in {table.path}"
        )
    return table


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Find duplicate keys with conflicting counts, and how many versions tie for most views."""
    items = parse_items(bronze, ["video_id", *COUNTS], ["response_id"]).dropna(
        subset="video_id"
    )
    versions = items.groupBy(*KEY, *COUNTS).agg(F.count("*").alias("copies"))
    versions_by_views = versions.groupBy(*KEY, "view_count").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    key_stats = versions_by_views.groupBy(KEY).agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        F.min("view_count").alias("min_views"),
        F.max("view_count").alias("max_views"),
        F.max_by("versions", "view_count").alias("tied_versions"),
    )
    response_counts = items.groupBy(KEY).agg(
        F.count_distinct("response_id").alias("responses")
    )
    conflicts = key_stats.filter(F.col("versions") > 1).join(response_counts, KEY)
    return conflicts.select(
        *KEY,
        "copies",
        "responses",
        "versions",
        "min_views",
        "max_views",
        "tied_versions",
    )


def build_change_log(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a row of old and new string values per field that merging ``updates`` would change."""
    tracked_cols = [name for name in ITEM_FIELDS if name not in KEY]
    stored = silver.select(*KEY, F.struct(*tracked_cols).alias("old"))
    deduped_updates = deduplicate_snapshots(updates.dropna(subset="video_id"))
    matched = stored.join(
        deduped_updates.select(*KEY, F.struct(*tracked_cols).alias("new")), KEY
    )
    changes = matched.select(
        *KEY, F.inline(F.array(*map(_column_change_struct, tracked_cols)))
    )
    return changes.dropna(subset="column_name")


def _invalid_field_struct(field: str) -> Column:
    """Return a (field, raw_value) struct if the item's field is invalid, otherwise null."""
    value = F.col("item")[field]
    parse = parse_utc if field == "publishedAt" else parse_count
    is_invalid = (
        value.isNull() if field == "id" else value.isNotNull() & parse(value).isNull()
    )
    return F.when(
        is_invalid, F.struct(F.lit(field).alias("field"), value.alias("raw_value"))
    )


def _column_change_struct(name: str) -> Column:
    old, new = F.col("old")[name], F.col("new")[name]
    string_cols = [
        (format_utc(value) if name == "published_at" else value.cast("string")).alias(
            alias
        )
        for alias, value in (("old_value", old), ("new_value", new))
    ]
    return F.when(
        ~old.eqNullSafe(new), F.struct(F.lit(name).alias("column_name"), *string_cols)
    )
