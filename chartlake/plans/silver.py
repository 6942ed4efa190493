"""Silver layer: one typed snapshot per video and batch date, with its engagement rate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.errors import DataQualityError
from chartlake.functions.measures import engagement_rate, total
from chartlake.functions.times import parse_utc
from chartlake.operators.batches import repartition_by_batch
from chartlake.operators.gates import check_not_null
from chartlake.operators.joins import LookupTable
from chartlake.operators.ranking import first_per_group
from chartlake.operators.shaping import (
    cast_counters,
    add_date_parts,
    explode_fields,
    trim_text,
)
from chartlake.plans.bronze import read_bronze
from chartlake.plans.lineage import stamp_lineage
from chartlake.sources import schemas
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import WriteResult

log = logging.getLogger(__name__)

KEY = ["video_id", "_batch_date"]
COUNTS = ["view_count", "like_count", "comment_count"]

# Merges rewrite whole files, so this limits how many rows from other dates must be copied.
ROWS_PER_LOADED_FILE = 150_000

# Maps each silver column to its field path in a response item.
ITEM_FIELDS = {
    "video_id": "id",
    "published_at": "snippet.publishedAt",
    "channel_id": "snippet.channelId",
    "video_title": "snippet.title",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
    "duration": "contentDetails.duration",
    "definition": "contentDetails.definition",
}


@dataclass(frozen=True)
class SilverReport:
    """Load metrics: items read, merge result, table row count and null IDs per rejected date."""

    items: int
    merged: WriteResult
    stored_rows: int
    rejected: dict[str, int]


def extract_item_fields(
    bronze: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode responses to one row per item, with the batch date and ``columns`` as raw strings."""
    field_paths = {name: ITEM_FIELDS[name] for name in columns}
    return explode_fields(bronze, "items", field_paths, ["_batch_date", *keep])


def parse_items(
    bronze: DataFrame,
    columns: Sequence[str] = tuple(ITEM_FIELDS),
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse the output of ``extract_item_fields`` into typed columns.

    Unless ``strict`` is set, invalid counts become 0 and invalid timestamps become null.
    """
    items_df = extract_item_fields(bronze, columns, keep)
    items_df = cast_counters(
        items_df, [name for name in columns if name in COUNTS], strict
    )
    items_df = trim_text(
        items_df, [name for name in columns if name.endswith("_title")]
    )
    column_exprs = {
        "published_at": parse_utc("published_at", strict),
        "definition": F.coalesce("definition", F.lit("unknown")),
    }
    return items_df.withColumns(
        {name: column_exprs[name] for name in columns if name in column_exprs}
    )


def deduplicate_snapshots(
    snapshots_df: DataFrame, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``, then descending views, likes and comments.

    Ties are broken by channel ID and then all other columns, so the result is independent of
    input order.
    """
    tiebreakers = [name for name in snapshots_df.columns if name not in KEY + COUNTS]
    tiebreakers.sort(key=lambda name: name != "channel_id")
    sort_order = [*order_by, *map(F.desc, COUNTS), *map(F.asc_nulls_last, tiebreakers)]
    return first_per_group(snapshots_df, KEY, sort_order)


def add_silver_columns(snapshots_df: DataFrame) -> DataFrame:
    """Add derived columns to the snapshots and project them to the silver schema."""
    enriched_df = add_date_parts(snapshots_df, "published_at", "published").withColumns(
        {"engagement_rate": engagement_rate(), "_layer": F.lit("silver")}
    )
    return enriched_df.select(*StructType.fromDDL(schemas.SILVER).names)


def upsert_candidates(lake: Lake, items_df: DataFrame) -> WriteResult:
    """Deduplicate and upsert parsed items, replacing existing rows even if the new counts are lower."""
    deduplicated_df = add_silver_columns(
        stamp_lineage(deduplicate_snapshots(items_df), "silver")
    )
    return lake.silver.merge(
        deduplicated_df, KEY, audit_columns=["_silver_processed_at"]
    )


def refine_silver(lake: Lake, bronze: DataFrame, strict: bool = False) -> SilverReport:
    """Validate, parse and upsert complete bronze batches into silver.

    The null ID check runs per batch date before the write. An item without an ID causes its whole
    date to be rejected, so it is never written and does not block other dates.
    """
    id_check_df = check_not_null(
        extract_item_fields(bronze, ["video_id"]), "video_id", by=["_batch_date"]
    )
    check_results = id_check_df.collect()
    rejected_dates = {
        row["_batch_date"]: row.observed for row in check_results if not row.passed
    }
    for batch_date, null_count in sorted(rejected_dates.items()):
        log.warning("rejected batch %s: %d items lack an id", batch_date, null_count)
    valid_df = bronze.filter(~F.col("_batch_date").isin(list(rejected_dates)))
    merge_result = upsert_candidates(lake, parse_items(valid_df, strict=strict))
    item_count = sum(row.checked for row in check_results)
    return SilverReport(
        item_count, merge_result, lake.silver.read().count(), rejected_dates
    )


def check_stored_ids(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Count silver rows and null video IDs per batch date, plus a grand total row with a null date.

    This catches null IDs introduced by corrections, which bypass the pre-load check. Failures raise
    ``DataQualityError`` if ``strict`` is set and are otherwise only reported.
    """
    id_check_df = check_not_null(silver, "video_id", by=["_batch_date"])
    batch_counts_df = materialize(
        id_check_df.select("_batch_date", "checked", "observed")
    )
    totals_df = batch_counts_df.agg(
        F.lit(None), total("checked"), total("observed").alias("null_ids")
    )
    if strict and (null_count := totals_df.first().null_ids):
        raise DataQualityError(f"silver holds {null_count} rows without a video id")
    report_df = batch_counts_df.union(totals_df).toDF(
        "_batch_date", "stored_rows", "null_ids"
    )
    return report_df.withColumn("passed", F.col("null_ids") == 0)


def overwrite_snapshots(lake: Lake, snapshots_df: DataFrame) -> WriteResult:
    """Overwrite silver with the given snapshots, which must be unique by key.

    Each file holds a contiguous range of batch dates within its month partition, so a later merge
    of one date rewrites only the few files covering it, regardless of history length.
    """
    partitioned_df = repartition_by_batch(
        add_silver_columns(snapshots_df), lake.silver.partition_by, ROWS_PER_LOADED_FILE
    )
    return lake.silver.overwrite(partitioned_df, arranged=True)


def upsert_snapshots(lake: Lake, updates_df: DataFrame) -> WriteResult:
    """Upsert typed snapshots into silver. Correcting a publish time can change a row's partition."""
    return lake.silver.merge(add_silver_columns(deduplicate_snapshots(updates_df)), KEY)


def label_merge_outcomes(
    after_df: DataFrame, before_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Label each post-merge row as 'updated', 'inserted' or 'kept' by comparing merge keys."""
    existing_keys_df = before_df.select(*KEY, F.lit("updated").alias("outcome"))
    outcomes_df = source_df.select(*KEY).distinct().join(existing_keys_df, KEY, "left")
    labelled_df = LookupTable(outcomes_df.fillna("inserted", "outcome"), KEY).join_to(
        after_df, "left"
    )
    return labelled_df.fillna("kept", "outcome")


def count_bronze_items_per_snapshot(lake: Lake) -> DataFrame:
    """Return each silver row's key and counts with the number of matching bronze items."""
    items_df = extract_item_fields(read_bronze(lake), ["video_id"])
    item_counts_df = items_df.groupBy(*KEY).agg(F.count("*").alias("bronze_items"))
    silver_df = lake.silver.read().select(*KEY, *COUNTS)
    return silver_df.join(item_counts_df, KEY, "left").fillna(0, "bronze_items")
