"""Batch filtering, repartitioning and calendar helpers.

Any data that this module broadcasts, collects or sorts in a single task has at most one row per
calendar date, or per date and coarse partition, such as a month.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import resolve_batch_date
from chartlake.operators.joins import null_safe_join, assign_salt
from chartlake.sources.scratch import materialize_with_metrics


def filter_batch(df: DataFrame, batch_date: str | None = None) -> DataFrame:
    """Filter to one batch date (default: today). Enables partition pruning on bronze."""
    return df.filter(F.col("_batch_date") == resolve_batch_date(batch_date))


def latest_batch(df: DataFrame, column: str = "_batch_date") -> DataFrame:
    """Filter to the latest batch. Spark evaluates the subquery first and pushes the filter down."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def filter_matching_batches(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter ``df`` to the batch dates present in ``other``, using predicate pushdown."""
    return df.filter(F.col("_batch_date").isin(collect_distinct_dates(other)))


def number_batches(df: DataFrame) -> DataFrame:
    """Add ``batch_no``, the dense rank of the batch date, so missing dates leave no gaps."""
    batch_no = F.row_number().over(Window.orderBy("_batch_date"))
    batch_numbers = df.select("_batch_date").distinct().withColumn("batch_no", batch_no)
    return df.join(F.broadcast(batch_numbers), "_batch_date")


def repartition_by_batch(
    df: DataFrame, partition_by: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition into evenly sized tasks, each holding consecutive batches of a table partition.

    Large batches are split across tasks, and small partitions share one. Ranges are derived from
    row counts, which read only the key columns; ``repartitionByRange`` would compute the entire
    input twice.
    """
    keys = [*partition_by, "_batch_date"]
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(Window.orderBy(*keys)) - F.col("_size")
    ranges, metrics = materialize_with_metrics(
        sizes.withColumn("_first", offset), rows=F.sum("_size")
    )
    total_rows = metrics["rows"] or 1
    num_tasks = math.ceil(total_rows / rows_per_task)
    position = F.zeroifnull(F.col("_first") + assign_salt(F.col("_size"), *df.columns))
    task_id = F.floor(position / math.ceil(total_rows / num_tasks)).cast("int")
    assigned = null_safe_join(df, F.broadcast(ranges), keys, "left").withColumn(
        "_task", task_id
    )
    return assigned.repartitionById(num_tasks, F.col("_task")).select(*df.columns)


def previous_day_value(column: str, keys: Sequence[str]) -> Column:
    """Return the value of ``column`` on the previous calendar day, or null if that day is missing.

    Rows must be unique by ``keys`` and batch date.
    """
    window = Window.partitionBy(*keys).orderBy("_batch_date")
    gap_days = F.datediff("_batch_date", F.lag("_batch_date").over(window))
    return F.when(gap_days == 1, F.lag(column).over(window))


def build_calendar(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with ``days``, an array of every date from the min to the max ``date_col``."""
    start = F.unix_date(F.min(date_col))
    end = F.unix_date(F.max(date_col))
    return df.agg(
        F.transform(F.sequence(start, end), F.date_from_unix_date).alias("days")
    )


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "_batch_date"
) -> list:
    """Collect the distinct non-null dates in ``df`` as a sorted list."""
    return sorted(
        value for (value,) in df.select(date_col).dropna().distinct().collect()
    )
