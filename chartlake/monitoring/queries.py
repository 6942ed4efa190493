"""Entry points for running alerts and reliability reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.monitoring import alerts, capacity, runs
from chartlake.sources.datasets import load


def failed_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent alerts for failed runs, one row per feed and firing 15-minute window."""
    return alerts.get_window_alerts(
        load(spark, data_dir, "metric_points"), alerts.FAILED_RUNS
    )


def succeeded_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return info alerts for successful runs, one row per feed and firing 15-minute window."""
    return alerts.get_window_alerts(
        load(spark, data_dir, "metric_points"), alerts.SUCCEEDED_RUNS
    )


def failed_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent alerts for failed activities, one row per feed and firing 15-minute window."""
    return alerts.get_window_alerts(
        load(spark, data_dir, "metric_points"), alerts.FAILED_ACTIVITIES
    )


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage warnings, one row per feed and six-hour window averaging over 4 GiB."""
    return alerts.get_window_alerts(
        load(spark, data_dir, "metric_points"), alerts.CAPACITY
    )


def rule_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules in the ``alert_rules`` table.

    Adding a rule requires no code change. Returns one row per rule, feed and firing window.
    """
    points = load(spark, data_dir, "metric_points")
    return alerts.rule_table_alerts(points, load(spark, data_dir, "alert_rules"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed-run and capacity alerts into incidents with start and end times.

    Overlapping windows fire repeatedly for the same cause, so notifications should use incidents.
    """
    points = load(spark, data_dir, "metric_points")
    return alerts.build_incidents(points, [alerts.FAILED_RUNS, alerts.CAPACITY])


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast which feeds will exceed the storage threshold in a week at their current growth rate."""
    return capacity.capacity_forecast(load(spark, data_dir, "metric_points"))


def delivery_deadline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's compliance with the 06:30 UTC delivery SLA."""
    return runs.build_delivery_report(load(spark, data_dir, "batch_runs"))


def activity_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily run's failures and durations per date and activity."""
    activities = load(spark, data_dir, "activity_runs")
    return runs.activity_reliability(activities, load(spark, data_dir, "batch_runs"))


def timeout_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each feed's activities come to their timeouts, as an early warning."""
    return runs.compute_timeout_headroom(load(spark, data_dir, "activity_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that violated the limit of one concurrent run per feed."""
    return runs.overlapping_runs(load(spark, data_dir, "batch_runs"))


def rerun_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the reruns caused by each failure.

    Returns one row per run, linking it to the first attempt and the first success in its rerun
    chain.
    """
    return runs.rerun_chains(load(spark, data_dir, "batch_runs"))
