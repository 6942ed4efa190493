"""Daily file maintenance for the lake. It never modifies rows or deletes files."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.zorder import ZCurve
from chartlake.plans.gold import GOLD_TABLES
from chartlake.session import run_concurrently
from chartlake.sources import schemas
from chartlake.sources.lake import Lake
from chartlake.sources.tables import Table
from chartlake.storage.inventory import EXPIRING_LAYERS, expired_files
from chartlake.storage.layout import (
    ROWS_PER_FILE,
    cluster,
    compact,
    find_files_to_cluster,
)

# Z-order silver by the columns used in lookups.
CLUSTER_COLUMNS = ("channel_id", "video_id", "published_date")


@dataclass(frozen=True)
class MaintenanceReport:
    """Counts of rewritten and verified rows per table, and of files past retention."""

    verified_rows: dict[str, int]
    expired_files: int


def maintain_layout(
    lake: Lake,
    expired: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    full: bool = False,
) -> MaintenanceReport:
    """Run ``cluster_silver``, compact gold, and record the files eligible for deletion.

    By default, ``expired`` is computed from a current file listing of the lake. Pass it explicitly
    to use a storage inventory instead.
    """

    def optimize_table(table: Table) -> int:
        if table is lake.silver:
            return cluster_silver(lake, rows_per_file, full)
        return compact(table, rows_per_file)

    tables = [
        table for table in (lake.silver, *map(lake.gold, GOLD_TABLES)) if table.exists()
    ]
    verified_counts = run_concurrently(lake.spark, optimize_table, tables)
    if expired is None:
        inventory_df = lake.inventory(EXPIRING_LAYERS)
        expired = expired_files(
            inventory_df, inventory_df.filter("is_live"), datetime.now(UTC)
        )
    return MaintenanceReport(
        {table.name: row_count for table, row_count in zip(tables, verified_counts)},
        get_expired_files_table(lake).overwrite(expired).rows,
    )


def cluster_silver(
    lake: Lake, rows_per_file: int = ROWS_PER_FILE, full: bool = False
) -> int:
    """Cluster the files written since the last run and return the number of rows rewritten.

    A ``full`` run refits the Z-order curve and rewrites all of silver. It also compacts the small
    files left by daily runs, so it should be run periodically.
    """
    pending_files = find_files_to_cluster(lake.silver, everything=full)
    file_row_counts = [
        count for counts in pending_files.values() for count in counts.values()
    ]
    return cluster(
        lake.silver,
        silver_curve(lake, full, file_row_counts),
        rows_per_file,
        due=pending_files,
    )


def silver_curve(
    lake: Lake, refit: bool = False, file_row_counts: Collection[int] = ()
) -> ZCurve:
    """Load or fit silver's Z-order curve, which is persisted so all runs use the same sort order.

    If ``file_row_counts`` covers every silver file, fitting skips recounting the rows.
    """
    curve_table = lake.table("audit", "silver_curve", "curve STRING")
    if curve_table.exists() and not refit:
        return ZCurve(**json.loads(curve_table.read().first().curve))
    silver_df = lake.silver.read()
    row_count = (
        sum(file_row_counts)
        if len(file_row_counts) == len(silver_df.inputFiles())
        else None
    )
    curve = ZCurve.fit(silver_df, CLUSTER_COLUMNS, rows=row_count)
    if any(map(any, curve.cuts.values())):
        curve_json = F.lit(json.dumps(asdict(curve))).alias("curve")
        curve_table.swap_in(lake.spark.range(1, numPartitions=1).select(curve_json))
    return curve


def get_expired_files_table(lake: Lake) -> Table:
    """Return the audit table where maintenance records files past retention."""
    return lake.table("audit", "expired_files", schemas.LAKE_FILE)
