"""Row counts and checksums for comparing datasets without a sort or a join."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Fingerprint(NamedTuple):
    """A group's row count and checksum, independent of row order and file layout."""

    rows: int
    checksum: int


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Null flags are included because Spark's hash skips nulls."""
    sorted_columns = sorted(columns)
    return F.xxhash64(*sorted_columns, *map(F.isnull, sorted_columns))


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], hash_col: Column | None = None
) -> dict[tuple, Fingerprint]:
    """Collect a fingerprint per non-empty group. Use with low-cardinality keys, such as partitions.

    ``hash_col`` defaults to the ``row_hash`` of all columns.
    """
    hash_col = row_hash(df.columns) if hash_col is None else hash_col
    results = df.groupBy(*keys).agg(*_fingerprint_aggregates(hash_col)).collect()
    return {
        tuple(key): Fingerprint(rows, int(checksum))
        for *key, rows, checksum in results
        if rows
    }


def observe_fingerprint(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Callable[[], Fingerprint]]:
    """Return the observed DataFrame and a function that gets its fingerprint after an action.

    This needs no extra scan, but retried tasks are double-counted if it is upstream of a shuffle.
    """
    observation = Observation()

    def get_fingerprint() -> Fingerprint:
        return Fingerprint(
            observation.get["rows"], int(observation.get["checksum"] or 0)
        )

    return (
        df.observe(observation, *_fingerprint_aggregates(row_hash(columns))),
        get_fingerprint,
    )


def combine_fingerprints(fingerprints: dict[tuple, Fingerprint]) -> Fingerprint:
    """Combine per-group fingerprints into one."""
    return Fingerprint(
        count_rows(fingerprints), sum(fp.checksum for fp in fingerprints.values())
    )


def count_rows(fingerprints: dict[tuple, Fingerprint]) -> int:
    """Return the total row count across all groups."""
    return sum(fp.rows for fp in fingerprints.values())


def _fingerprint_aggregates(hash_col: Column) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum(hash_col.cast("decimal(20, 0)")).alias("checksum"),
    ]
