"""Storage usage forecasts for early warning of capacity alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from chartlake.monitoring.alerts import CAPACITY, AlertRule

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def capacity_forecast(
    points: DataFrame, days_ahead: int = 7, rule: AlertRule = CAPACITY
) -> DataFrame:
    """Extrapolate each feed's least-squares storage trend ``days_ahead`` days past its latest point.

    The fit uses centred moments, which allow partial aggregation before the shuffle and stay
    precise for large epoch timestamps. Feeds with fewer than two distinct timestamps are excluded.
    """
    micros = F.unix_micros("ts").cast("double")
    trends = (
        points.filter((F.col("metric") == rule.metric) & F.isnotnull("value"))
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("points"),
            (F.regr_slope("value", micros) * _MICROS_PER_DAY).alias("bytes_per_day"),
            F.avg("value").alias("mean_bytes"),
            ((F.max(micros) - F.avg(micros)) / _MICROS_PER_DAY).alias("days_past_mean"),
            (F.min("ts") < F.max("ts")).alias("has_line"),
        )
    )
    growth = F.col("bytes_per_day") * (F.col("days_past_mean") + days_ahead)
    forecast = F.col("mean_bytes") + growth
    return trends.filter("has_line").select(
        "feed_id",
        "points",
        "bytes_per_day",
        forecast.alias("forecast_bytes"),
        (forecast > rule.threshold).alias("will_exceed"),
    )
