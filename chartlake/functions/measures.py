"""Metrics and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement_rate(
    likes: Column | str = "like_count", views: Column | str = "view_count"
) -> Column:
    """Compute likes per thousand views to four decimals. Zero or null views are treated as 1."""
    return F.round(F.try_divide(likes, F.greatest(views, F.lit(1))) * 1000, 4)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def latest_known(column: str, order: str = "_batch_date") -> Column:
    """Aggregate to the latest non-null value of ``column``, ordered by ``order``."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col(order))).alias(column)
