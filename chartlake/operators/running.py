"""Running sums and maxima over groups or tables that are too large for a single task."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import null_safe_join
from chartlake.sources.scratch import materialize


def running(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates per group, up to and including the current row, ignoring nulls.

    A plain window would process each group in one task. Instead, rows are range-partitioned, the
    window runs within each range, and results are offset by the subtotals of the preceding ranges.
    Rows that tie on ``order`` share a range, so it should be nearly unique to avoid skew.
    """
    agg_specs = [
        (name, value, F.sum, operator.add) for name, value in (sums or {}).items()
    ]
    agg_specs += [
        (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
    ]
    # Range boundaries are resampled for every job, so materialize the partition IDs before use.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *[agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs]
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        f"_before_{name}": agg_fn(name).over(preceding)
        for name, _, agg_fn, _ in agg_specs
    }
    # Only a range's first group can start in an earlier range, so at most one row per range remains.
    offsets = subtotals.withColumns(offset_cols).select(*keys, "_range", *offset_cols)
    offsets = offsets.dropna(how="all", subset=list(offset_cols))

    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {}
    for name, value, agg_fn, combine_fn in agg_specs:
        local_agg = agg_fn(value).over(local_window)
        running_cols[name] = F.coalesce(
            combine_fn(local_agg, F.col(f"_before_{name}")), local_agg
        )
    with_offsets = null_safe_join(
        partitioned, F.broadcast(offsets), [*keys, "_range"], "left"
    )
    return with_offsets.withColumns(running_cols).drop("_range", *offset_cols)
