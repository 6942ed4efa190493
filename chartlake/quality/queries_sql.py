"""DuckDB reference queries that provide the expected results for the data-quality audit tests."""

from chartlake.sources.datasets_sql import (
    BRONZE_ITEMS,
    LANDED_JSON,
    LANDED_RESPONSES,
    LATEST_INGESTS,
    deduplicate_sql,
    parse_count_sql,
    parse_timestamp_sql,
    is_valid_date_sql,
    parse_items_sql,
    upsert_sql,
)

STAGE_COUNTS = f"""
WITH items AS {BRONZE_ITEMS},
dates AS (
    SELECT _batch_date AS day, count(*) AS bronze_rows, count(_corrupt_record) AS corrupt_rows,
        count(*) FILTER (items IS NULL OR len(items) = 0) AS itemless_rows
    FROM bronze_responses GROUP BY ALL
),
counted AS (
    SELECT dates.*, count(item_position) AS exploded_rows,
        count(item_position) - count(video_id) AS null_id_rows, count(DISTINCT video_id) AS ids
    FROM dates LEFT JOIN items ON _batch_date = day GROUP BY ALL
),
keys AS (
    SELECT video_id, _batch_date, true AS stored FROM video_snapshots
    UNION ALL SELECT video_id, _batch_date, false FROM items
)
SELECT day AS _batch_date, bronze_rows, corrupt_rows, itemless_rows, exploded_rows, null_id_rows,
    ids + least(null_id_rows, 1) AS deduplicated_rows,
    (SELECT count(DISTINCT video_id) FROM keys
        WHERE keys._batch_date = day AND (stored OR null_id_rows = 0)) AS stored_rows
FROM counted
"""

QUALITY_GATES = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(batch_date)::DATE, max(batch_date)::DATE, INTERVAL 1 DAY))
        ::DATE::TEXT AS batch_date
    FROM landed_files WHERE {is_valid_date_sql("batch_date")}
)
SELECT 'landing_present' AS check_name, batch_date, count(file_id) AS observed,
    observed > 0 AS passed
FROM calendar LEFT JOIN landed_files USING (batch_date) GROUP BY batch_date
UNION ALL SELECT 'bronze_not_empty', NULL, count(*), count(*) > 0 FROM bronze_responses
UNION ALL SELECT 'video_id_not_null', _batch_date, null_id_rows, null_id_rows = 0
FROM ({STAGE_COUNTS})
"""

STORED_SILVER_GATE = f"""
SELECT _batch_date, count(*) AS stored_rows, count(*) - count(video_id) AS null_ids,
    null_ids = 0 AS passed
FROM {upsert_sql(deduplicate_sql("snapshot_updates"))} GROUP BY ROLLUP (_batch_date)
"""

FAILED_FETCHES = f"""
SELECT _batch_date AS batch_date,
    CASE WHEN has_error THEN 'api_error' WHEN is_corrupt THEN 'corrupt'
        ELSE 'empty_chart' END AS problem,
    error_code, count(*) AS responses, count(DISTINCT feed_id) AS feeds
FROM {LANDED_RESPONSES} WHERE coalesce(len(items), 0) = 0 GROUP BY ALL
UNION ALL
SELECT batch_date, 'blank_file', NULL, count(*), 0 FROM landed_files
WHERE {is_valid_date_sql("batch_date")} AND NOT regexp_matches(body, '\\S') GROUP BY batch_date
"""

DAILY_HEALTH_CHECK = f"""
WITH expected AS (
    SELECT DISTINCT feed_id,
        unnest((SELECT list(DISTINCT _batch_date) FROM bronze_responses)) AS batch_date
    FROM batch_runs
),
runs AS (SELECT feed_id, batch_date, list(status) AS states FROM batch_runs GROUP BY ALL),
responses AS (
    SELECT feed_id, _batch_date AS batch_date, count(*) AS fetched
    FROM bronze_responses GROUP BY ALL
),
videos AS (
    SELECT feed_id, _batch_date AS batch_date, count(DISTINCT items.video_id) AS shown,
        count(DISTINCT silver.video_id) AS stored
    FROM {BRONZE_ITEMS} items LEFT JOIN video_snapshots silver USING (video_id, _batch_date)
    GROUP BY ALL
)
SELECT feed_id, batch_date,
    CASE WHEN 'Succeeded' IN states THEN 'succeeded' WHEN 'InProgress' IN states THEN 'running'
        WHEN states IS NOT NULL THEN 'failed' ELSE 'missing' END AS run_state,
    coalesce(fetched, 0) AS bronze_rows, coalesce(shown, 0) AS bronze_videos,
    coalesce(stored, 0) AS silver_videos,
    run_state = 'succeeded' AND bronze_rows > 0 AND silver_videos = bronze_videos AS healthy
FROM expected
LEFT JOIN runs USING (feed_id, batch_date)
LEFT JOIN responses USING (feed_id, batch_date)
LEFT JOIN videos USING (feed_id, batch_date)
"""

RECONCILE_BRONZE_SILVER = f"""
SELECT video_id, _batch_date,
    CASE WHEN view_count IS NULL THEN 'missing_in_silver'
        WHEN bronze_views IS NULL THEN 'missing_in_bronze' ELSE 'views_differ' END AS finding,
    bronze_views, view_count AS silver_views
FROM (SELECT video_id, _batch_date, max(view_count) AS bronze_views FROM {BRONZE_ITEMS}
    WHERE video_id IS NOT NULL GROUP BY ALL)
FULL JOIN (FROM video_snapshots SEMI JOIN bronze_responses USING (_batch_date))
    USING (video_id, _batch_date)
WHERE bronze_views IS DISTINCT FROM view_count
"""

QUARANTINE_BAD_VALUES = f"""
SELECT response_id, item_position, field, raw_value, video_id, _batch_date
FROM (
    SELECT *, unnest(['id', 'viewCount', 'likeCount', 'commentCount', 'publishedAt']) AS field,
        unnest([item.id, item.statistics.viewCount, item.statistics.likeCount,
            item.statistics.commentCount, item.snippet.publishedAt]) AS raw_value
    FROM {parse_items_sql(LATEST_INGESTS)}
)
WHERE CASE WHEN field = 'id' THEN raw_value IS NULL
    WHEN raw_value IS NULL THEN false
    WHEN field = 'publishedAt' THEN {parse_timestamp_sql("raw_value")} IS NULL
    ELSE {parse_count_sql("raw_value")} IS NULL END
"""

DUPLICATE_CONFLICTS = f"""
SELECT video_id, _batch_date, count(*) AS copies, count(DISTINCT response_id) AS responses,
    count(DISTINCT counts) AS versions, min(view_count) AS min_views, max(view_count) AS max_views,
    count(DISTINCT counts) FILTER (view_count = most) AS tied_versions
FROM (
    SELECT *, [view_count, like_count, comment_count] AS counts,
        max(view_count) OVER (PARTITION BY video_id, _batch_date) AS most
    FROM {BRONZE_ITEMS} WHERE video_id IS NOT NULL
)
GROUP BY ALL HAVING versions > 1
"""


def _unpivot_sql(snapshots: str) -> str:
    """Build SQL that unpivots snapshots to one row per snapshot and column, with string values."""
    return f"""(
    FROM (
        SELECT video_id AS id, _batch_date,
            strftime(timezone('UTC', published_at), '%Y-%m-%dT%H:%M:%SZ') AS published_at,
            COLUMNS(* EXCLUDE (published_at, _batch_date, _silver_processed_at))::TEXT
        FROM {snapshots}
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id, _batch_date))))"""


SNAPSHOT_CHANGE_LOG = f"""
SELECT id AS video_id, _batch_date, column_name, stored.value AS old_value, sent.value AS new_value
FROM {_unpivot_sql("video_snapshots")} stored
JOIN {_unpivot_sql(deduplicate_sql("snapshot_updates"))} sent USING (id, _batch_date, column_name)
WHERE old_value IS DISTINCT FROM new_value
"""

SILVER_COLUMN_PROFILE = f"""
SELECT *,
    lag(null_share) OVER (PARTITION BY column_name ORDER BY _batch_date) AS previous_null_share
FROM (
    SELECT _batch_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        coalesce(list_max(map_values(histogram(value))), 0)::BIGINT AS top_value_rows,
        null_count / row_count AS null_share
    FROM {_unpivot_sql("video_snapshots")} GROUP BY _batch_date, column_name
)
"""

SCHEMA_DRIFT_REPORT = rf"""
SELECT *, batch_date = min(batch_date) OVER (PARTITION BY json_path, json_type) AS is_new
FROM (
    SELECT _batch_date AS batch_date,
        regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS json_path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
        count(*) AS occurrences
    FROM {LANDED_JSON}, LATERAL json_tree(response) node
    WHERE node.fullkey <> '$' GROUP BY ALL
)
"""
