"""Exact quantiles for groups of any size.

Spark's exact percentiles hold all distinct values of a group in one task. However, clamping values
to an interval that contains a quantile does not change that quantile. For large groups, mergeable
sketches therefore first narrow such an interval until few distinct values remain inside it.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import LookupTable

# Maximum number of distinct values per group that a single task may hold.
VALUES_PER_GROUP = 200_000

# Each pass splits an interval into this many equal-frequency buckets and keeps about four.
_GRID_SIZE = 1_000
_SHRINK_PER_PASS = _GRID_SIZE // 5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    *aggs: Column,
) -> DataFrame:
    """Compute exact discrete quantiles of ``column`` per group, ignoring nulls.

    ``quantiles`` maps output names to fractions. Each result is the smallest value with at least
    that fraction of values at or below it. ``aggs`` are extra aggregates to compute in the same
    pass. ``df`` is read more than once, so it should be a plain scan or materialized.
    """
    exprs = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {name})").alias(name)
        for name, q in quantiles.items()
    ]
    return (
        clamp_around_quantiles(df, keys, column, quantiles)
        .groupBy(*keys)
        .agg(*aggs, *exprs)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str, *aggs: Column
) -> DataFrame:
    """Compute the median like ``exact_quantiles``, but average the middle two for even counts."""
    clamped = clamp_around_quantiles(df, keys, column, {name: 0.5})
    return clamped.groupBy(*keys).agg(*aggs, F.median(name).alias(name))


def clamp_around_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """For each quantile, add a clamped, low-cardinality copy of ``column`` that preserves it."""
    if not keys:
        raise ValueError("quantiles need at least one column to group by")
    values = df.withColumn("_value", F.col(column).cast("double"))
    max_values = values.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    initial_bounds = {f"_low_{name}": F.lit(-math.inf) for name in quantiles}
    initial_bounds |= {f"_high_{name}": F.lit(math.inf) for name in quantiles}
    with_bounds = values.withColumns(initial_bounds)
    while max_values > VALUES_PER_GROUP:
        with_bounds = LookupTable(
            _narrow_bounds(with_bounds, keys, quantiles), keys
        ).join_to(values)
        max_values //= _SHRINK_PER_PASS
    return with_bounds.select(*df.columns, *map(_clamp_to_bounds, quantiles))


def _clamp_to_bounds(name: str) -> Column:
    clamped = F.least(F.greatest("_value", f"_low_{name}"), f"_high_{name}")
    return F.when(F.isnotnull("_value"), clamped).alias(name)


def _narrow_bounds(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with tighter bounds for each quantile."""
    summaries = df.groupBy(*keys).agg(
        *[_summarize_range(name).alias(name) for name in quantiles]
    )
    bounds = [
        bound for name, q in quantiles.items() for bound in _quantile_bounds(name, q)
    ]
    return summaries.select(*keys, *bounds)


def _summarize_range(name: str) -> Column:
    value = F.col("_value")
    low = F.col(f"_low_{name}")
    high = F.col(f"_high_{name}")
    value_in_range = F.when((value > low) & (value < high), value)
    fractions = F.lit(np.linspace(0, 1, _GRID_SIZE + 1))
    return F.struct(
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.count(value).alias("size"),
        F.count_if(value <= low).alias("below"),
        F.count(value_in_range).alias("inside"),
        F.percentile_approx(value_in_range, fractions, 10 * _GRID_SIZE).alias("grid"),
    )


def _quantile_bounds(name: str, quantile: float) -> list[Column]:
    """Return the grid points on either side of a quantile's rank.

    A margin of three ranks covers rounding and the median's second middle value. One extra grid
    step covers the sketch error, which is a tenth of a step. If a bound falls outside the grid,
    the previous bound is kept.
    """
    summary = F.col(name)
    rank_in_range = quantile * summary["size"] - summary["below"]
    low_index = (
        F.floor(F.try_divide(rank_in_range - 3, summary["inside"]) * _GRID_SIZE) - 1
    )
    high_index = (
        F.ceil(F.try_divide(rank_in_range + 3, summary["inside"]) * _GRID_SIZE) + 1
    )

    def get_grid_point(index: Column) -> Column:
        return F.get(
            summary["grid"],
            F.least(F.greatest(index, F.lit(0)), F.lit(_GRID_SIZE)).cast("int"),
        )

    low = F.when(low_index >= 0, get_grid_point(low_index)).otherwise(summary["low"])
    high = F.when(high_index <= _GRID_SIZE, get_grid_point(high_index)).otherwise(
        summary["high"]
    )
    return [low.alias(f"_low_{name}"), high.alias(f"_high_{name}")]
