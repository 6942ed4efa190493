"""Tests for alerts and run reports, using inputs small enough to verify by hand."""

from datetime import timedelta

import pytest

from chartlake.monitoring import alerts, capacity, runs
from chartlake.sources import schemas
from tests.builders import failed_step, make_df, point, utc
from tests.comparison import rows

GIB = 1024**3


def points(spark, metric, values_by_time):
    records = [
        point(metric, f"2024-03-01 {time}", value)
        for time, value in values_by_time.items()
    ]
    return make_df(spark, schemas.METRIC_POINT, records)


def format_times(df, column):
    return [f"{timestamp:%H:%M}" for (timestamp,) in rows(df, column)]


def run(run_id, day, started, ended, status="Succeeded", feed=1):
    times = {
        "started_at": utc(f"{day} {started}"),
        "ended_at": ended and utc(f"{day} {ended}"),
    }
    return {
        "run_id": run_id,
        "feed_id": feed,
        "batch_date": day,
        "status": status,
    } | times


def test_window_includes_start_and_excludes_end(spark):
    failures = points(
        spark, "PipelineFailedRuns", {"06:05": 1, "09:00": 0, "10:00": None}
    )
    fired = alerts.get_window_alerts(failures, alerts.FAILED_RUNS)
    assert format_times(fired, "window_start") == ["05:55", "06:00", "06:05"]


def test_mean_alert_uses_exclusive_threshold_and_avoids_int64_overflow(spark):
    at_threshold = points(
        spark, "UsedCapacity", {"12:10": 4 * GIB - 1, "12:20": 4 * GIB + 1}
    )
    assert alerts.get_window_alerts(at_threshold, alerts.CAPACITY).isEmpty()
    at_max = points(spark, "UsedCapacity", {"12:10": 2**63 - 1, "12:20": 2**63 - 1})
    assert (
        rows(alerts.get_window_alerts(at_max, alerts.CAPACITY), "observed")
        == [(2.0**63,)] * 6
    )


def test_slide_interval_need_not_divide_window_and_may_leave_gaps(spark):
    rules = [
        ("uneven", "m", "Count", 25, 10, 0, 1, True),
        ("gapped", "m", "Count", 2, 60, 0, 1, True),
        ("disabled", "m", "Count", 25, 10, 0, 1, False),
    ]
    rules_df = make_df(spark, schemas.ALERT_RULE, rules)
    fired = alerts.rule_table_alerts(
        points(spark, "m", {"06:04": 0, "08:05": 0}), rules_df
    )
    assert format_times(fired, "window_start") == [
        "05:40",
        "05:50",
        "06:00",
        "07:50",
        "08:00",
    ]


def test_static_rules_reject_unknown_aggregation_and_duplicate_metrics(spark):
    with pytest.raises(ValueError, match="'Median' is not one of"):
        alerts.AlertRule("m", "Median", 5, 5, threshold=0, severity=1)
    with pytest.raises(ValueError, match="several rules on one metric"):
        alerts.evaluate_windows(
            points(spark, "m", {}), [alerts.CAPACITY, alerts.CAPACITY]
        )


def test_single_non_alerting_window_separates_incidents(spark):
    failures = points(spark, "PipelineFailedRuns", {"06:00": 1, "06:10": 2, "06:30": 1})
    assert rows(
        alerts.build_incidents(failures, [alerts.FAILED_RUNS]).drop("feed_id", "metric")
    ) == [
        (utc("2024-03-01 06:05"), utc("2024-03-01 06:30"), 5, 3.0),
        (utc("2024-03-01 06:35"), utc("2024-03-01 06:50"), 3, 1.0),
    ]


@pytest.mark.parametrize("start", ["1970-01-01", "2224-03-01"])
def test_capacity_forecast_is_independent_of_start_date(spark, start):
    usage_points = [
        point(
            "UsedCapacity",
            str(utc(start) + timedelta(hours=hours)),
            GIB + hours * GIB // 32,
        )
        for hours in (0, 1, 8)
    ]
    forecast = capacity.capacity_forecast(
        make_df(spark, schemas.METRIC_POINT, usage_points)
    )
    assert rows(forecast) == [
        pytest.approx((1, 3, 0.75 * GIB, 6.5 * GIB, True), rel=1e-9)
    ]


def test_delivery_deadline_is_inclusive_and_dates_without_runs_are_missed(spark):
    history = [
        run(1, "2024-03-01", "06:00", "06:30"),
        run(2, "2024-03-03", "06:00", "06:01", "Failed"),
        run(3, "2024-03-03", "06:30", "06:31:30"),
        run(4, "2024-03-03", "06:00", None, "InProgress", feed=2),
    ]
    report = runs.build_delivery_report(make_df(spark, schemas.BATCH_RUN, history))
    assert rows(report) == [(1, 1, 1, 1, 1.5, 15.75), (2, 0, 0, 3, None, None)]


def test_runs_overlap_only_while_both_are_active(spark):
    intervals = [
        ("06:00", "06:30"),
        ("06:30", None),
        ("07:00", "08:00"),
        ("07:30", "07:40"),
    ]
    history = [
        run(run_id, "2024-03-01", *interval)
        for run_id, interval in enumerate(intervals)
    ]
    overlaps = runs.overlapping_runs(make_df(spark, schemas.BATCH_RUN, history))
    assert rows(overlaps, "run_id", "other_runs") == [(2, 1), (3, 2)]


def test_overlaps_include_zero_duration_runs_and_break_start_ties_by_run_id(spark):
    intervals = [("06:00", "06:00"), ("06:00", "07:00"), ("06:00", "06:20")]
    intervals += [("06:10", "06:10"), ("06:10", "06:15"), ("07:00", "07:00")]
    history = [
        run(run_id, "2024-03-01", *interval)
        for run_id, interval in enumerate(intervals)
    ]
    overlaps = runs.overlapping_runs(make_df(spark, schemas.BATCH_RUN, history))
    assert rows(overlaps, "run_id", "other_runs") == [(2, 1), (3, 2), (4, 2)]


def test_headroom_is_negative_when_step_exceeds_timeout(spark):
    steps = [
        failed_step(index, f"2024-03-01 {ended}")
        | {"activity": "gold", "started_at": utc("2024-03-01 06:00")}
        for index, ended in enumerate(["06:08", "06:09", "06:15"])
    ]
    report = runs.compute_timeout_headroom(
        make_df(spark, schemas.ACTIVITY_RUN, steps * 2)
    )
    assert rows(report) == [(1, "gold", 600, 3, 2, 900.0, -0.5)]
