"""Compaction and clustering, which rewrite a table's files without changing its data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.errors import DataIntegrityError
from chartlake.functions.constants import collection_literal
from chartlake.operators.fingerprints import (
    Fingerprint,
    combine_fingerprints,
    count_rows,
    compute_fingerprints,
    observe_fingerprint,
)
from chartlake.operators.joins import assign_salt
from chartlake.operators.zorder import ZCurve, add_bucket_index
from chartlake.sources.tables import Partition, Table

ROWS_PER_FILE = 1_000_000

# This prefix distinguishes clustered files from files written by later loads.
_CLUSTERED_FILE_PREFIX = "clustered"

# Sample sizes for estimating clustered file boundaries. File sizes are accurate to a few percent.
_SAMPLES_PER_FILE = 2_000
_MOST_SAMPLES = 1_000_000

# Row count per file URI, grouped by partition.
FileSizes = dict[Partition, dict[str, int]]


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Compact a table into fewer, larger files and return the number of rows rewritten.

    Each partition gets at most twice the minimum number of files required by ``rows_per_file``.
    An unpartitioned table gets the minimum, but its file count never increases. Data that is
    already compact is not rewritten, and a single-file unpartitioned table is not scanned.
    """
    if not table.partition_by and len(table.read().inputFiles()) <= 1:
        return 0
    old_files, target_file_counts = [], {}
    for partition, row_counts in _count_rows_per_file(table).items():
        min_files = math.ceil(sum(row_counts.values()) / rows_per_file)
        if table.partition_by:
            is_compact = (
                len(row_counts) < 2 * min_files
                and max(row_counts.values()) <= rows_per_file
            )
        else:
            is_compact = len(row_counts) <= min_files
        if not is_compact:
            old_files.extend(row_counts)
            target_file_counts[partition] = min_files
    if not old_files:
        return 0
    df = table.read(target_file_counts)
    df, get_source_fingerprint = observe_fingerprint(df, df.columns)
    if not table.partition_by:
        return _rewrite(
            table,
            old_files,
            df.repartition(target_file_counts[()]),
            get_source_fingerprint,
        )
    salt = assign_salt(table.per_partition(target_file_counts), *df.columns)
    repartitioned_df = df.repartition(
        sum(target_file_counts.values()), *table.partition_by, salt
    )
    return _rewrite(
        table,
        old_files,
        repartitioned_df,
        get_source_fingerprint,
        {"maxRecordsPerFile": rows_per_file},
    )


def find_files_to_cluster(table: Table, everything: bool = False) -> FileSizes:
    """Return row counts for the unclustered files, or for all files if ``everything`` is set."""
    is_clustered = F.col("_metadata.file_name").startswith(_CLUSTERED_FILE_PREFIX)
    return _count_rows_per_file(table, ~is_clustered | everything)


def cluster(
    table: Table,
    curve: ZCurve,
    rows_per_file: int = ROWS_PER_FILE,
    everything: bool = False,
    due: FileSizes | None = None,
) -> int:
    """Z-order the unclustered files and return the number of rows rewritten.

    Within a partition, the new files cover consecutive Z-value ranges of about ``rows_per_file``
    rows each. Already clustered files are skipped unless ``everything`` is set.
    Pass the result of ``find_files_to_cluster`` as ``due`` to avoid recomputing it.
    """
    due = find_files_to_cluster(table, everything) if due is None else due
    old_files = [uri for row_counts in due.values() for uri in row_counts]
    if not old_files:
        return 0
    df = table.read_files(old_files)
    partition_sizes = {
        partition: sum(due[partition].values()) for partition in sorted(due, key=str)
    }
    partition_index = table.per_partition(
        {partition: i for i, partition in enumerate(partition_sizes)}
    )
    zorder_df = curve.locate(df)
    boundaries = _compute_task_boundaries(
        zorder_df, curve, partition_index, list(partition_sizes.values()), rows_per_file
    )

    observed_df, get_source_fingerprint = observe_fingerprint(zorder_df, df.columns)
    # Break ties by row hash so that a skewed Z-value can be split across several files.
    sort_key = _place(curve, partition_index, F.xxhash64(*df.columns) / 2.0**64 + 0.5)
    # Sorting by the partition columns first stops the writer from sorting the rows again.
    clustered_df = (
        _split_at(observed_df, sort_key, boundaries)
        .sortWithinPartitions(*table.partition_by, "z_value")
        .select(*df.columns)
    )
    write_options = {"mapreduce.output.basename": _CLUSTERED_FILE_PREFIX}
    return _rewrite(
        table, old_files, clustered_df, get_source_fingerprint, write_options
    )


def repartition_by_batch_date(
    rows: DataFrame, rows_per_task: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition to mimic daily loads: one date per task, with large dates split across tasks."""
    row_counts = rows.groupBy("_batch_date").count().collect()
    task_counts = {day: math.ceil(count / rows_per_task) for day, count in row_counts}
    task_offsets = dict(zip(task_counts, accumulate(task_counts.values(), initial=0)))
    offset, num_tasks = (
        collection_literal(mapping, "map<string, int>")[F.col("_batch_date")]
        for mapping in (task_offsets, task_counts)
    )
    task_id = (offset + assign_salt(num_tasks, *rows.columns)).cast("int")
    return rows.repartitionById(max(sum(task_counts.values()), 1), task_id)


def _count_rows_per_file(table: Table, file_filter: Column | bool = True) -> FileSizes:
    """Count the rows in each matching file, grouped by partition, without reading data columns."""
    df = table.read_with_files().filter(F.lit(file_filter))
    row_counts = defaultdict(dict)
    for *partition, uri, count in (
        df.groupBy(*table.partition_by, "_file").count().collect()
    ):
        row_counts[tuple(partition)][uri] = count
    return row_counts


def _place(curve: ZCurve, partition_index: Column, tiebreaker: Column) -> Column:
    """Build a numeric sort key that orders by partition, Z-value, then a tiebreaker from 0 to 1."""
    return partition_index + (F.col("z_value") + tiebreaker) / float(curve.length)


def _compute_task_boundaries(
    zorder_df: DataFrame,
    curve: ZCurve,
    partition_index: Column,
    partition_sizes: list[int],
    rows_per_task: int,
) -> list[float]:
    """Estimate the sort key boundaries that split the partitions into equally sized tasks.

    ``partition_sizes`` determines which partitions contain a boundary. Only their Z-order columns
    are sampled, whereas ``repartitionByRange`` would read every row in full, some of them twice.
    """
    total_rows = sum(partition_sizes)
    end_offsets = list(accumulate(partition_sizes))
    num_tasks = math.ceil(total_rows / rows_per_task)
    partition_quantiles = defaultdict(list)
    for task_id in range(1, num_tasks):
        rank = task_id * total_rows // num_tasks
        index = bisect_right(end_offsets, rank)
        partition_quantiles[index].append(
            (rank - end_offsets[index] + partition_sizes[index])
            / partition_sizes[index]
        )
    if not partition_quantiles:
        return []
    fraction = (
        min(num_tasks * _SAMPLES_PER_FILE, _MOST_SAMPLES, total_rows) / total_rows
    )
    sample_df = zorder_df.filter(
        partition_index.isin(list(partition_quantiles))
    ).sample(fraction, seed=0)
    # A random tiebreaker has the same distribution as the hash and avoids reading other columns.
    sampled_keys = sample_df.select(
        _place(curve, partition_index, F.rand(0)).alias("place")
    ).toArrow()
    # Add each partition's index (its minimum sort key) so unsampled partitions still get a boundary.
    sort_keys = sorted([*partition_quantiles, *sampled_keys["place"].to_pylist()])
    boundaries = []
    for index, quantiles in partition_quantiles.items():
        start, end = bisect_left(sort_keys, index), bisect_left(sort_keys, index + 1)
        boundaries += [
            sort_keys[start + int(quantile * (end - start))] for quantile in quantiles
        ]
    return boundaries


def _split_at(rows: DataFrame, place: Column, boundaries: list[float]) -> DataFrame:
    """Range-partition on ``place``, with one task per sorted boundary plus one for the rest."""
    bits = len(boundaries).bit_length()
    padded_boundaries = boundaries + [math.inf] * (2**bits - 1 - len(boundaries))
    boundary_array = collection_literal(padded_boundaries, "array<double>")
    bucketed_df = add_bucket_index(
        rows.withColumn("_place", place), "_task", F.col("_place"), boundary_array, bits
    )
    return bucketed_df.repartitionById(len(boundaries) + 1, F.col("_task"))


def _rewrite(
    table: Table,
    old_files: list[str],
    arranged: DataFrame,
    get_source_fingerprint: Callable[[], Fingerprint],
    write_options: dict[str, str | int] | None = None,
) -> int:
    """Replace ``old_files`` with ``arranged`` after verifying the staged data's fingerprints."""
    staged_fingerprints: dict[Partition, Fingerprint] = {}

    def verify(staged_df: DataFrame) -> None:
        staged_fingerprints.update(compute_fingerprints(staged_df, table.partition_by))
        if combine_fingerprints(staged_fingerprints) == get_source_fingerprint():
            return
        # Observed metrics double-count rerun tasks, so confirm the mismatch against the old files.
        if staged_fingerprints != compute_fingerprints(
            table.read_files(old_files), table.partition_by
        ):
            raise DataIntegrityError(
                f"the rewrite of {table.path} differs from it; the table was kept"
            )

    table.replace_files(old_files, arranged, verify, write_options)
    return count_rows(staged_fingerprints)
