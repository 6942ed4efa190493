"""Upserts and join helpers that handle skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
# Maximum number of hot keys to salt. Any key outside the top N holds less than 1/N of the rows.
SALTED_KEYS = 10_000


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    delete_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows in full and inserting the rest.

    ``source`` must have one row per key. Null keys never match, so those rows are always inserted.
    ``delete_keys`` overrides the keys to delete from ``target``, for when some are not reinserted.
    """
    keys_to_remove = (source if delete_keys is None else delete_keys).select(*keys)
    unchanged = target.join(keys_to_remove, list(keys), "left_anti")
    return unchanged.unionByName(source).select(*target.columns)


def in_key_range(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that each key lies between its minimum and maximum in ``df``.

    Apply it to the other side of a join with ``df`` to skip files that cannot contain a match.
    The bounds are collected first, because Parquet statistics are only compared with literals.
    """
    key_ranges = df.agg(*[F.array(F.min(key), F.max(key)).alias(key) for key in keys])
    [bounds] = key_ranges.toArrow().to_pylist()
    return reduce(operator.and_, [F.col(key).between(*bounds[key]) for key in keys])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt_count(row_count: Column, rows_per_salt: int | None = None) -> Column:
    """Return the number of salts needed for a key with ``row_count`` rows."""
    return F.ceil(row_count / (rows_per_salt or ROWS_PER_SALT))


def assign_salt(num_salts: Column | str, *hash_columns: str) -> Column:
    """Compute a row's salt from ``hash_columns``. It is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(*hash_columns), num_salts)


def explode_salts(num_salts: Column | str) -> Column:
    """Replicate a row once for each salt of its key."""
    max_salt = (F.col(num_salts) if isinstance(num_salts, str) else num_salts) - 1
    return F.explode(F.sequence(F.lit(0), max_salt))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` with the hot keys of ``facts`` salted in proportion to their size."""
    counts = facts.groupBy(*keys).agg(
        salt_count(F.count("*"), rows_per_salt).alias("_salts")
    )
    top_keys = (
        counts.filter(F.col("_salts") > 1).orderBy(F.desc("_salts")).limit(SALTED_KEYS)
    )
    hot_keys = F.broadcast(materialize(top_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = null_safe_join(facts, hot_keys, keys, "left").select(
        *facts.columns, assign_salt(num_salts, *facts.columns).alias("_salt")
    )
    replicated_lookup = null_safe_join(lookup, hot_keys, keys, "left").select(
        *lookup.columns, explode_salts(num_salts).alias("_salt")
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


class LookupTable:
    """A table with few rows per key, materialized once with metrics, for joining to skewed data.

    Uses a broadcast join if its estimated size is within the limit, and a salted join otherwise.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: Column) -> None:
        self.keys = keys
        self.rows, self.measures = materialize_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df)), **metrics
        )

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` on the left. Null keys match each other."""
        if (self.measures["size"] or 0) <= BROADCAST_BYTES:
            return null_safe_join(facts, F.broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the memory that a row of scalar columns takes in a hash table."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return sum(string_sizes, F.lit(32 + 16 * len(df.columns)).cast("long"))
