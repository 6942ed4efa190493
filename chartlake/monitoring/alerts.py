"""Sliding-window alerts per feed over metric points (feed_id, ts, metric, value).

Windows are aligned to 1970-01-01 00:00 UTC, with an inclusive start and exclusive end. A rule fires
when its aggregate is strictly above its threshold. Null values and empty windows are ignored.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.constants import lookup_value
from chartlake.functions.times import add_minutes, time_bucket
from chartlake.operators.joins import LookupTable

AGGREGATIONS = ("Total", "Average", "Minimum", "Maximum", "Count")
ALERT_COLUMNS = [
    "feed_id",
    "window_start",
    "window_end",
    "metric",
    "observed",
    "severity",
]


@dataclass(frozen=True)
class AlertRule:
    """A threshold condition on one metric. A lower ``severity`` is more urgent."""

    metric: str
    aggregation: str
    window_minutes: int
    slide_minutes: int
    threshold: int
    severity: int

    def __post_init__(self) -> None:
        if self.aggregation not in AGGREGATIONS:
            raise ValueError(f"{self.aggregation!r} is not one of {AGGREGATIONS}")


FAILED_RUNS = AlertRule("PipelineFailedRuns", "Total", 15, 5, threshold=0, severity=1)
SUCCEEDED_RUNS = AlertRule(
    "PipelineSucceededRuns", "Total", 15, 5, threshold=0, severity=3
)
FAILED_ACTIVITIES = AlertRule(
    "ActivityFailedRuns", "Total", 15, 5, threshold=0, severity=1
)
CAPACITY = AlertRule(
    "UsedCapacity", "Average", 360, 60, threshold=4 * 1024**3, severity=2
)
BUILT_IN_RULES = (FAILED_RUNS, SUCCEEDED_RUNS, FAILED_ACTIVITIES, CAPACITY)


def evaluate_windows(points: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return every non-empty window for the given rules, with a ``firing`` flag.

    ``points`` may be a batch or streaming DataFrame. All rules share one aggregation, as streaming
    requires, so each rule must target a different metric.
    """
    if len({rule.metric for rule in rules}) != len(rules):
        raise ValueError(
            "several rules on one metric belong in a table for rule_table_alerts"
        )
    metrics_by_window = defaultdict(list)
    for rule in rules:
        metrics_by_window[rule.window_minutes, rule.slide_minutes].append(rule.metric)
    windowed = [
        points.filter(F.col("metric").isin(metrics) & F.isnotnull("value")).select(
            "feed_id",
            "metric",
            F.window("ts", f"{duration} minutes", f"{slide} minutes"),
            "value",
        )
        for (duration, slide), metrics in metrics_by_window.items()
    ]
    aggregated = (
        reduce(DataFrame.union, windowed)
        .groupBy("feed_id", "metric", "window")
        .agg(*_summary_aggregates())
    )
    rule_struct = lookup_value(
        "metric", {rule.metric: _rule_to_struct(rule) for rule in rules}
    )
    windows_with_rules = aggregated.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        | {name: rule_struct[name] for name in ("aggregation", "threshold", "severity")}
    )
    return _evaluate_thresholds(windows_with_rules)


def get_window_alerts(points: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the firing windows for one rule. ``observed`` is a long except for Average rules."""
    firing = evaluate_windows(points, [rule]).filter("firing")
    if rule.aggregation != "Average":
        firing = firing.withColumn("observed", F.col("amount").cast("long"))
    return firing.select(ALERT_COLUMNS)


def rule_table_alerts(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the firing windows for every enabled, valid rule in a table, in a single scan.

    Points that belong to the same set of windows are pre-aggregated into panes. Only the panes, at
    most two per slide regardless of window duration, are then exploded into their windows.
    """
    valid_rules = rules.filter(
        F.col("enabled")
        & (F.least("window_minutes", "slide_minutes") > 0)
        & F.col("aggregation").isin(*AGGREGATIONS)
    ).drop("enabled")
    duration = F.col("window_minutes")
    slide = F.col("slide_minutes")
    group_cols = [*valid_rules.columns, "feed_id"]
    first_slot = time_bucket(add_minutes("ts", -duration), slide) + 1
    last_slot = time_bucket("ts", slide)
    panes = (
        LookupTable(valid_rules, ["metric"])
        .join_to(
            points.select("feed_id", "ts", "metric", "value").dropna(subset="value")
        )
        .groupBy(*group_cols, first_slot.alias("first"), last_slot.alias("last"))
        .agg(*_summary_aggregates())
        .filter(F.col("first") <= F.col("last"))
    )
    window_start = F.timestamp_seconds(F.col("slot") * slide * 60)
    windows = (
        panes.withColumn("slot", F.explode(F.sequence("first", "last")))
        .groupBy(*group_cols, "slot")
        .agg(
            F.sum("Total").alias("Total"),
            F.min("Minimum").alias("Minimum"),
            F.max("Maximum").alias("Maximum"),
            F.sum("Count").alias("Count"),
        )
        .withColumns(
            {
                "window_start": window_start,
                "window_end": add_minutes(window_start, duration),
            }
        )
    )
    return (
        _evaluate_thresholds(windows)
        .filter("firing")
        .select("rule_name", *ALERT_COLUMNS)
    )


def build_incidents(points: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Merge consecutive firing windows into incidents (gaps and islands).

    An incident fires at the end of its first window and resolves at the end of the next non-firing
    window. A feed has at most one window per slide, regardless of how many points it sends.
    """
    slide = lookup_value("metric", {rule.metric: rule.slide_minutes for rule in rules})
    series_window = Window.partitionBy("feed_id", "metric").orderBy("window_start")
    incident_id = time_bucket("window_start", slide) - F.row_number().over(
        series_window
    )
    return (
        evaluate_windows(points, rules)
        .filter("firing")
        .withColumn("incident", incident_id)
        .groupBy("feed_id", "metric", "incident")
        .agg(
            F.min("window_end").alias("fired_at"),
            add_minutes(F.max("window_end"), slide).alias("resolved_at"),
            F.count("*").alias("window_count"),
            F.max("observed").alias("peak"),
        )
        .drop("incident")
    )


def _summary_aggregates() -> list[Column]:
    """Return the base aggregates for all rule types. Sum as decimal, as byte counts overflow a long."""
    return [
        F.sum(F.col("value").cast("decimal(19, 0)")).alias("Total"),
        F.min("value").alias("Minimum"),
        F.max("value").alias("Maximum"),
        F.count("value").alias("Count"),
    ]


def _rule_to_struct(rule: AlertRule) -> Column:
    return F.struct(
        F.lit(rule.aggregation).alias("aggregation"),
        F.lit(rule.threshold).cast("long").alias("threshold"),
        F.lit(rule.severity).alias("severity"),
    )


def _evaluate_thresholds(windows: DataFrame) -> DataFrame:
    """Add ``observed`` and ``firing``. Averages are compared as sums to avoid rounding errors."""
    is_average = F.col("aggregation") == "Average"
    amount = F.when(is_average, F.col("Total"))
    for name in ("Total", "Minimum", "Maximum", "Count"):
        amount = amount.when(F.col("aggregation") == name, F.col(name))
    divisor = F.when(is_average, F.col("Count")).otherwise(1)
    return windows.withColumns(
        {
            "amount": amount,
            "observed": amount.cast("double") / divisor,
            "firing": amount > F.col("threshold").cast("decimal(19, 0)") * divisor,
        }
    )
