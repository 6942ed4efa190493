"""Top-k rows per group.

Filtering directly on a row number lets Spark limit every group in each map task, before the
shuffle. Even a skewed group with a third of all rows sends only ``k`` rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order``, ranked from 1. Null keys form groups."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. The result is deterministic if ``order`` has no ties."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")
