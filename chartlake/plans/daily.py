"""Entry points that run the pipeline end to end, from raw files to gold."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.errors import DataQualityError, LakeError
from chartlake.functions.times import is_batch_date, resolve_batch_date
from chartlake.operators.batches import collect_distinct_dates
from chartlake.plans.bronze import count_bronze, ingest_bronze, read_bronze
from chartlake.plans.gold import publish_gold
from chartlake.plans.maintenance import maintain_layout
from chartlake.plans.runbook import register_layers
from chartlake.plans.silver import KEY, SilverReport, extract_item_fields, refine_silver
from chartlake.sources import files
from chartlake.sources.lake import DEFAULT_DATABASE, Lake
from chartlake.sources.raw_zone import RawZone

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "maintenance")

_CATCH_UP_SCHEMA = """batch_date STRING, status STRING, bronze_appended BIGINT, silver_inserted BIGINT,
    silver_replaced BIGINT, bronze_total BIGINT, silver_total BIGINT"""


@dataclass(frozen=True)
class RunReport:
    """A run's batch date and the row counts of each completed stage."""

    batch_date: str
    stages: dict[str, Any]


class StageFailed(LakeError):
    """Raised when a run fails at ``stage``. ``report`` covers the stages completed before it."""

    def __init__(self, stage: str, report: RunReport, reason: Exception) -> None:
        super().__init__(f"batch {report.batch_date} stopped at {stage}: {reason}")
        self.stage = stage
        self.report = report
        self.reason = reason


def run_batch(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    batch_date: str | None = None,
    database: str = DEFAULT_DATABASE,
    last_stage: str = STAGES[-1],
) -> RunReport:
    """Run the pipeline for one batch date through ``last_stage``, stopping at the first failure.

    A blank date defaults to today in UTC. It is resolved once, so a run that crosses midnight keeps
    its date. To recover from any failure, rerun the date: bronze will contain duplicate responses,
    but silver and gold are idempotent. A batch of only blank files fails the run only if the lake
    has no history either.
    """
    run_date = resolve_batch_date(batch_date)
    lake = Lake(spark, lake_root, database)
    raw = RawZone(spark, raw_root)
    report = RunReport(run_date, {})
    jobs: dict[str, Callable[[], Any]] = {
        "bronze": lambda: ingest_bronze(
            lake, raw, [run_date], allow_empty=lake.silver.exists()
        ),
        "silver": lambda: _refine_silver_or_raise(lake, run_date),
        "gold": lambda: publish_gold(lake),
        "maintenance": lambda: maintain_layout(lake),
    }
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        try:
            report.stages[stage] = jobs[stage]()
        except Exception as error:
            raise StageFailed(stage, report, error) from error
        log.info("batch %s, %s: %s", run_date, stage, report.stages[stage])
    return report


def backfill(lake: Lake, raw: RawZone) -> DataFrame:
    """Load all dates in the raw zone in one pass per layer, and return one result row per folder.

    ``status`` is 'bad_date' if the folder was skipped, 'null_ids' if it was loaded only to bronze,
    and 'loaded' otherwise. The other columns are its bronze row count and gold daily summary.
    """
    if not files.exists(lake.spark, raw.root):
        raise DataQualityError(f"there is no raw zone at {raw.root}")
    folders = list(raw.folders())
    file_counts = raw.count_files([name for name in folders if is_batch_date(name)])
    dates = [batch_date for batch_date, count in file_counts.items() if count]
    ingest_bronze(lake, raw, dates, allow_empty=True)
    rejected = refine_silver(lake, read_bronze(lake, dates)).rejected
    publish_gold(lake)

    statuses = dict.fromkeys(folders, "bad_date") | dict.fromkeys(file_counts, "loaded")
    statuses |= dict.fromkeys(rejected, "null_ids")
    status_df = lake.spark.createDataFrame(
        pa.table([list(statuses), list(statuses.values())], ["_batch_date", "status"]),
        "_batch_date STRING, status STRING",
    )
    bronze_counts = (
        read_bronze(lake).groupBy("_batch_date").agg(F.count("*").alias("bronze_rows"))
    )
    summary = lake.gold("gold_daily_summary").read_registered().drop("_gold_updated_at")
    return (
        status_df.join(bronze_counts, "_batch_date", "left")
        .fillna(0, "bronze_rows")
        .join(summary, "_batch_date", "left")
        .withColumnRenamed("_batch_date", "batch_date")
    )


def catch_up(lake: Lake, raw: RawZone) -> DataFrame:
    """Load the raw batches that have videos missing from silver, oldest first, and rebuild gold.

    Returns one row per valid date. ``status`` is 'complete' if nothing had to be written,
    'null_ids' if the batch was loaded only to bronze, and 'loaded' otherwise. The other columns
    hold the number of rows written for the batch and the table totals after it.
    """
    dates = raw.batch_dates()
    incomplete_dates = find_incomplete_dates(lake, raw, dates)
    totals = (count_bronze(lake), lake.silver.read().count())
    results = []
    for batch_date in dates:
        result = ("complete", 0, 0, 0)
        if batch_date in incomplete_dates:
            bronze = ingest_bronze(lake, raw, [batch_date])
            silver = refine_silver(lake, read_bronze(lake, [batch_date]))
            replaced = silver.merged.replaced_rows
            status = "null_ids" if silver.rejected else "loaded"
            result = (
                status,
                bronze.appended_rows,
                silver.merged.rows - replaced,
                replaced,
            )
            totals = (bronze.stored_rows, silver.stored_rows)
        log.info(
            "batch %s is %s; bronze holds %d rows and silver %d",
            batch_date,
            result[0],
            *totals,
        )
        results.append((batch_date, *result, *totals))
    publish_gold(lake)
    register_layers(lake)
    return lake.spark.createDataFrame(results, _CATCH_UP_SCHEMA)


def find_incomplete_dates(lake: Lake, raw: RawZone, dates: Sequence[str]) -> list[str]:
    """Return the ``dates`` whose raw files contain a video missing from silver for that date."""
    id_schema = StructType.fromDDL("items ARRAY<STRUCT<id: STRING>>")
    raw_ids = (
        extract_item_fields(raw.read(dates, id_schema), ["video_id"])
        .dropna()
        .distinct()
    )
    silver = lake.silver.read().filter(F.col("_batch_date").isin(list(dates)))
    return collect_distinct_dates(raw_ids.join(silver, KEY, "left_anti"))


def _refine_silver_or_raise(lake: Lake, batch_date: str) -> SilverReport:
    report = refine_silver(lake, read_bronze(lake, [batch_date]))
    if report.rejected:
        raise DataQualityError(f"{report.rejected[batch_date]} items lack an id")
    return report
