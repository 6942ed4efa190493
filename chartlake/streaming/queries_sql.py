"""DuckDB reference queries that compute each stream's expected final output in batch, for tests."""

from chartlake.monitoring.queries_sql import BUILT_IN_ALERTS, build_alerts_sql
from chartlake.plans.queries_sql import daily_summary_sql
from chartlake.sources.datasets_sql import (
    BRONZE_ITEMS,
    LANDED_ITEMS,
    deduplicate_sql,
    upsert_sql,
)

_FAILED_STEPS = """(SELECT DISTINCT * FROM activity_runs
    WHERE status = 'Failed' AND ended_at IS NOT NULL)"""

INGEST_INCREMENTAL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY video_id, _batch_date) AS bronze_items
    FROM {LANDED_ITEMS} WHERE video_id IS NOT NULL
)
SELECT video_id, _batch_date, view_count, like_count, comment_count, bronze_items
FROM {deduplicate_sql("items")}
"""

STREAM_SILVER_UPSERT = f"""
WITH winners AS (
    FROM snapshot_updates WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, _batch_date ORDER BY
        _silver_processed_at DESC, view_count DESC, like_count DESC, comment_count DESC) = 1
)
SELECT video_id, _batch_date, view_count, like_count, comment_count, _silver_processed_at
FROM {upsert_sql("winners")}
"""

STREAM_DAILY_SUMMARY = daily_summary_sql(
    deduplicate_sql(f"{BRONZE_ITEMS} WHERE video_id IS NOT NULL")
)

STREAM_DEDUP_RESPONSES = """
SELECT response_id, feed_id, etag, _batch_date, _ingested_at, len(items)::INT AS item_count
FROM bronze_responses WHERE _corrupt_record IS NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY _ingested_at) = 1
"""

STREAM_ALERTS = f"""
SELECT feed_id, metric, window_start, window_end, observed, severity FROM ({BUILT_IN_ALERTS})
"""

_WITH_WATERMARKS = """(
    SELECT *, max(ts) OVER (ORDER BY received_at::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) - INTERVAL 10 MINUTES AS watermark
    FROM metric_points
    WHERE value IS NOT NULL AND metric IN
        ('PipelineFailedRuns', 'PipelineSucceededRuns', 'ActivityFailedRuns', 'UsedCapacity'))"""

_STILL_OPEN = "coalesce(to_timestamp((start + window_minutes) * 60) > watermark, true)"

TIMELY_ALERTS = f"""
SELECT feed_id, metric, window_start, window_end, observed, severity
FROM ({build_alerts_sql(points=_WITH_WATERMARKS, counts=_STILL_OPEN)})
"""

STREAM_LATE_POINTS = """
SELECT feed_id, metric, ts, value, received_at,
    max(ts) OVER (PARTITION BY feed_id ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS feed_clock
FROM metric_points QUALIFY ts < feed_clock - INTERVAL 10 MINUTES
"""

STREAM_FAILURE_CAUSES = f"""
SELECT signal.feed_id, ts AS signal_ts, activity_run_id, run_id, activity, error_code
FROM (SELECT DISTINCT feed_id, ts FROM metric_points
    WHERE metric = 'PipelineFailedRuns' AND value > 0) signal
LEFT JOIN {_FAILED_STEPS} step ON step.feed_id = signal.feed_id
    AND ended_at BETWEEN ts - INTERVAL 15 MINUTES AND ts + INTERVAL 5 MINUTES
"""

STREAM_FAILURE_BURSTS = f"""
WITH marked AS (
    SELECT *, ended_at - lag(ended_at) OVER (PARTITION BY feed_id ORDER BY ended_at)
        > INTERVAL 30 MINUTES AS opens
    FROM {_FAILED_STEPS}
)
SELECT feed_id, min(ended_at) AS burst_start, max(ended_at) AS burst_end, count(*) AS failures,
    count(DISTINCT run_id) AS runs
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY ended_at) AS burst
    FROM marked)
GROUP BY feed_id, burst
"""

STREAM_VIEW_MILESTONES = """
SELECT video_id, milestone, _batch_date::DATE AS reached_date, view_count,
    (reached_date - debut)::INT AS days_since_debut
FROM (
    SELECT *, min(_batch_date::DATE) OVER (PARTITION BY video_id) AS debut,
        unnest([100000, 1000000, 10000000, 100000000])::BIGINT AS milestone
    FROM video_snapshots
)
WHERE view_count >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY _batch_date) = 1
"""
