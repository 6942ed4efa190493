"""DuckDB reference queries used to test the alerts and run reports."""

_BUILT_IN_RULES = """(
    SELECT metric AS rule_name, * FROM (VALUES
        ('PipelineFailedRuns', 'Total', 15, 5, 0, 1),
        ('PipelineSucceededRuns', 'Total', 15, 5, 0, 3),
        ('ActivityFailedRuns', 'Total', 15, 5, 0, 1),
        ('UsedCapacity', 'Average', 360, 60, 4294967296, 2)
    ) rules(metric, aggregation, window_minutes, slide_minutes, threshold, severity))"""


def build_alerts_sql(
    rules: str = _BUILT_IN_RULES, points: str = "metric_points", counts: str = "true"
) -> str:
    """Build SQL for the rules' firing windows. The ``counts`` predicate filters point-window pairs."""
    return f"""
SELECT rule_name, feed_id, to_timestamp(start * 60) AS window_start,
    to_timestamp((start + window_minutes) * 60) AS window_end, metric,
    (CASE aggregation WHEN 'Total' THEN sum(value) WHEN 'Average' THEN avg(value)
        WHEN 'Minimum' THEN min(value) WHEN 'Maximum' THEN max(value)
        WHEN 'Count' THEN count(*) END)::DOUBLE AS observed, severity
FROM (
    SELECT *, floor(epoch(ts) / 60)::BIGINT AS at_minute,
        unnest(range(floor(at_minute / slide_minutes)::BIGINT * slide_minutes,
            at_minute - window_minutes, -slide_minutes)) AS start
    FROM {points} JOIN {rules} USING (metric) WHERE value IS NOT NULL
)
WHERE {counts}
GROUP BY rule_name, feed_id, start, window_minutes, metric, aggregation, threshold, severity
HAVING observed > threshold
"""


BUILT_IN_ALERTS = f"SELECT * EXCLUDE (rule_name) FROM ({build_alerts_sql()})"

_COUNT_ALERTS = (
    f"SELECT * REPLACE (observed::BIGINT AS observed) FROM ({BUILT_IN_ALERTS})"
)

FAILED_RUN_ALERTS = f"{_COUNT_ALERTS} WHERE metric = 'PipelineFailedRuns'"

SUCCEEDED_RUN_ALERTS = f"{_COUNT_ALERTS} WHERE metric = 'PipelineSucceededRuns'"

FAILED_ACTIVITY_ALERTS = f"{_COUNT_ALERTS} WHERE metric = 'ActivityFailedRuns'"

CAPACITY_ALERTS = f"FROM ({BUILT_IN_ALERTS}) WHERE metric = 'UsedCapacity'"

RULE_DRIVEN_ALERTS = build_alerts_sql(
    "(FROM alert_rules WHERE enabled AND window_minutes > 0 AND slide_minutes > 0)"
)

ALERT_INCIDENTS = f"""
WITH firing AS (
    SELECT *, if(metric = 'UsedCapacity', INTERVAL 1 HOUR, INTERVAL 5 MINUTES) AS slide,
        window_start - slide IS DISTINCT FROM lag(window_start) OVER in_order AS opens
    FROM ({BUILT_IN_ALERTS}) WHERE metric IN ('PipelineFailedRuns', 'UsedCapacity')
    WINDOW in_order AS (PARTITION BY feed_id, metric ORDER BY window_start)
)
SELECT feed_id, metric, min(window_end) AS fired_at, max(window_end + slide) AS resolved_at,
    count(*) AS window_count, max(observed) AS peak
FROM (SELECT *, count_if(opens) OVER (PARTITION BY feed_id, metric ORDER BY window_start) AS run
    FROM firing)
GROUP BY feed_id, metric, run
"""

CAPACITY_FORECAST = """
SELECT feed_id, count(*) AS points, regr_slope(value, day) AS bytes_per_day,
    regr_intercept(value, day) + 7 * bytes_per_day AS forecast_bytes,
    forecast_bytes > 4294967296 AS will_exceed
FROM (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY feed_id)) / 86400e6 AS day
    FROM metric_points WHERE metric = 'UsedCapacity' AND value IS NOT NULL
)
GROUP BY feed_id HAVING count(DISTINCT ts) > 1
"""

DELIVERY_DEADLINE_REPORT = """
WITH successes AS (FROM batch_runs WHERE status = 'Succeeded' AND ended_at IS NOT NULL),
days AS (
    SELECT feed_id, (epoch(min(ended_at)) - epoch(batch_date::DATE + TIME '06:30')) / 60 AS delay
    FROM successes GROUP BY feed_id, batch_date
)
SELECT feed_id, count(*) FILTER (delay <= 0) AS on_time_days,
    count(*) FILTER (delay > 0) AS late_days,
    (SELECT max(batch_date)::DATE - min(batch_date)::DATE + 1 FROM batch_runs) - count(delay)
        AS missed_days,
    max(delay) FILTER (delay > 0) AS worst_delay_minutes,
    (SELECT avg(epoch(ended_at - started_at)) / 60 FROM successes
        WHERE successes.feed_id = feeds.feed_id) AS avg_run_minutes
FROM (SELECT DISTINCT feed_id FROM batch_runs) feeds LEFT JOIN days USING (feed_id)
GROUP BY feed_id
"""

ACTIVITY_RELIABILITY = """
WITH steps AS (
    SELECT batch_date, activity, step.status = 'Failed' AS failed,
        if(failed, error_code, NULL) AS code,
        if(step.status = 'Succeeded', epoch(step.ended_at - step.started_at), NULL) AS seconds
    FROM (SELECT DISTINCT * FROM activity_runs) step LEFT JOIN batch_runs USING (run_id)
)
SELECT batch_date, activity, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    first(code ORDER BY frequency DESC, code) AS top_error_code,
    quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM (SELECT *, count(code) OVER (PARTITION BY batch_date, activity, code) AS frequency FROM steps)
GROUP BY ALL
"""

TIMEOUT_HEADROOM = """
SELECT feed_id, activity, limit_seconds, count(*) AS attempts,
    count(*) FILTER (took > 0.8 * limit_seconds) AS near_limit, max(took) AS worst_seconds,
    1 - worst_seconds / limit_seconds AS headroom
FROM (SELECT DISTINCT *, epoch(ended_at - started_at) AS took,
        if(activity = 'silver', 900, 600) AS limit_seconds FROM activity_runs)
WHERE activity IN ('bronze', 'silver', 'gold', 'optimize') AND ended_at IS NOT NULL
GROUP BY feed_id, activity, limit_seconds
"""

OVERLAPPING_RUNS = """
SELECT run.run_id, run.feed_id, run.batch_date, run.started_at, count(*) AS other_runs
FROM batch_runs run JOIN batch_runs other USING (feed_id)
WHERE (other.started_at, other.run_id) < (run.started_at, run.run_id)
    AND coalesce(other.ended_at > run.started_at, true)
GROUP BY ALL
"""

RERUN_CHAINS = """
WITH RECURSIVE chain(run_id, root_run_id, attempt) AS (
    SELECT run_id, run_id, 1 FROM batch_runs run
    WHERE NOT EXISTS (FROM batch_runs parent WHERE parent.run_id = run.rerun_of)
    UNION ALL
    SELECT run.run_id, root_run_id, attempt + 1
    FROM chain JOIN batch_runs run ON run.rerun_of = chain.run_id
)
SELECT run_id, root_run_id, attempt, nullif(count(attempt) OVER same_root, 0) AS chain_runs,
    min(ended_at) FILTER (status = 'Succeeded' AND attempt > 0) OVER same_root AS recovered_at
FROM batch_runs LEFT JOIN chain USING (run_id)
WINDOW same_root AS (PARTITION BY root_run_id)
"""
