"""DuckDB reference queries that produce the expected results for testing the lake's jobs."""

from chartlake.analytics.queries_sql import CHANNEL_TITLE_HISTORY
from chartlake.sources.datasets_sql import (
    BRONZE_ITEMS,
    LANDED_ITEMS,
    LANDED_RESPONSES,
    LATEST_INGESTS,
    ENGAGEMENT_RATE,
    deduplicate_sql,
    is_valid_date_sql,
    upsert_sql,
    id_gate_sql,
)
from chartlake.storage.queries_sql import EXPIRED_FILES

_PUBLISHED_YEAR_MONTH = """year(timezone('UTC', published_at))::INT AS published_year,
    month(timezone('UTC', published_at))::INT AS published_month"""

_SILVER_VALUE_COLUMNS = f"""video_id, published_at, channel_id, video_title, channel_title, category_id,
    view_count, like_count, comment_count, duration, definition, {_PUBLISHED_YEAR_MONTH},
    timezone('UTC', published_at)::DATE AS published_date, {ENGAGEMENT_RATE} AS engagement_rate"""

_LATEST_LANDED_ITEMS = f"""(FROM {LANDED_ITEMS}
    WHERE _batch_date = (SELECT max(batch_date) FROM landed_files WHERE {is_valid_date_sql("batch_date")}))"""


def daily_summary_sql(snapshots: str) -> str:
    """Build the gold daily summary query over the ``snapshots`` relation."""
    return f"""
SELECT _batch_date, count(*) AS videos_processed, count(DISTINCT channel_id) AS unique_channels,
    sum(view_count)::BIGINT AS total_views, avg({ENGAGEMENT_RATE}) AS avg_engagement_rate
FROM {snapshots} GROUP BY _batch_date
"""


def channel_stats_sql(snapshots: str) -> str:
    """Build the gold channel statistics query over the ``snapshots`` relation."""
    return f"""
SELECT channel_id, channel_title, count(*) AS total_videos, sum(view_count)::BIGINT AS total_views,
    sum(like_count)::BIGINT AS total_likes, total_views // total_videos AS avg_views_per_video,
    avg({ENGAGEMENT_RATE}) AS avg_engagement_rate
FROM {snapshots} GROUP BY ALL
"""


LAND_RESPONSES = f"""
SELECT response_id, _batch_date AS batch_date, feed_id, etag, len(items)::INT AS item_count,
    items[1].id AS first_video_id, items[1].snippet.title AS first_title
FROM {LATEST_INGESTS} WHERE _corrupt_record IS NULL
"""

INGEST_BRONZE = f"""
SELECT _batch_date, feed_id, etag, fetch_millis, len(items)::INT AS item_count, is_corrupt,
    'video_api_v3' AS _source_system, 'bronze' AS _layer
FROM {LANDED_RESPONSES}
"""

EVOLVE_BRONZE_SCHEMA = f"""
SELECT _batch_date, count(*) AS responses, count(fetch_millis) AS timed_responses,
    max(fetch_millis) AS max_fetch_millis, count(error_code) AS error_responses,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count,
    coalesce(sum(list_count(tag_counts)), 0)::BIGINT AS tagged_items,
    coalesce(sum(list_sum(tag_counts)), 0)::BIGINT AS tag_count
FROM (SELECT *, [len(item.snippet.tags) FOR item IN items] AS tag_counts FROM {LANDED_RESPONSES})
WHERE NOT is_corrupt GROUP BY _batch_date
"""

REFINE_SILVER = f"SELECT {_SILVER_VALUE_COLUMNS}, _batch_date FROM {deduplicate_sql(id_gate_sql(BRONZE_ITEMS))}"

MERGE_SILVER_BATCH = f"""
WITH batch AS (
    SELECT winner.*, if(stored.video_id IS NULL, 'inserted', 'updated') AS outcome
    FROM {deduplicate_sql(id_gate_sql(BRONZE_ITEMS))} winner
    LEFT JOIN video_snapshots stored USING (video_id, _batch_date)
    WHERE _batch_date = (SELECT max(_batch_date) FROM bronze_responses)
)
SELECT video_id, _batch_date, view_count, like_count, comment_count, {ENGAGEMENT_RATE} AS engagement_rate,
    coalesce(outcome, 'kept') AS outcome
FROM {upsert_sql("batch")}
"""

UPSERT_SNAPSHOTS = f"""
SELECT video_id, _batch_date, published_at, channel_id, video_title, channel_title, category_id,
    view_count, like_count, comment_count, duration, definition, {_PUBLISHED_YEAR_MONTH}
FROM {upsert_sql(deduplicate_sql("snapshot_updates"))}
"""

GOLD_TOP_CHANNELS = channel_stats_sql("video_snapshots")

GOLD_TRENDING_MONTHLY = f"""
SELECT {_PUBLISHED_YEAR_MONTH}, category_id, count(*) AS video_count,
    sum(view_count)::BIGINT AS total_views, avg({ENGAGEMENT_RATE}) AS avg_engagement_rate,
    coalesce(strftime(timezone('UTC', published_at), '%Y-%m'), '') AS year_month
FROM video_snapshots GROUP BY ALL
"""

GOLD_CATEGORY_STATS = f"""
SELECT category_id, count(*) AS total_videos, avg(view_count) AS avg_views,
    avg(like_count) AS avg_likes, avg({ENGAGEMENT_RATE}) AS avg_engagement_rate,
    sum(view_count)::BIGINT AS total_views
FROM video_snapshots GROUP BY category_id
"""

GOLD_DAILY_SUMMARY = daily_summary_sql("video_snapshots")

PUBLISH_GOLD = f"""
SELECT 'gold_top_channels' AS gold_table, channel_id AS group_1, channel_title AS group_2,
    total_videos AS videos, total_views, avg_engagement_rate
FROM ({GOLD_TOP_CHANNELS})
UNION ALL
SELECT 'gold_trending_monthly', year_month, category_id, video_count, total_views,
    avg_engagement_rate
FROM ({GOLD_TRENDING_MONTHLY})
UNION ALL
SELECT 'gold_category_stats', category_id, NULL, total_videos, total_views, avg_engagement_rate
FROM ({GOLD_CATEGORY_STATS})
UNION ALL
SELECT 'gold_daily_summary', _batch_date, NULL, videos_processed, total_views, avg_engagement_rate
FROM ({GOLD_DAILY_SUMMARY})
"""

REFRESH_GOLD_INCREMENTALLY = channel_stats_sql(
    upsert_sql(deduplicate_sql("(FROM snapshot_updates WHERE video_id IS NOT NULL)"))
)

MAINTAIN_LAYOUT = f"""
WITH contents AS (
    SELECT gold_table AS table_name, total_views FROM ({PUBLISH_GOLD})
    UNION ALL SELECT 'silver_videos', view_count FROM video_snapshots
), tables AS (
    SELECT table_name, count(total_views) AS row_count,
        coalesce(sum(total_views), 0)::BIGINT AS total_views
    FROM unnest(['silver_videos', 'gold_top_channels', 'gold_trending_monthly',
        'gold_category_stats', 'gold_daily_summary']) names(table_name)
    LEFT JOIN contents USING (table_name) GROUP BY table_name
)
SELECT table_name, row_count, total_views, count(path) AS expired_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS expired_bytes
FROM tables LEFT JOIN ({EXPIRED_FILES}) USING (table_name) GROUP BY ALL
"""

RUN_DAILY_BATCH = f"""
WITH batch AS {deduplicate_sql(_LATEST_LANDED_ITEMS)}
FROM ({daily_summary_sql(upsert_sql("batch"))})
WHERE NOT EXISTS (FROM batch WHERE video_id IS NULL)
"""

BACKFILL_HISTORY = f"""
WITH items AS {LANDED_ITEMS},
loaded AS (SELECT _batch_date, count(*) AS bronze_rows FROM {LANDED_RESPONSES} GROUP BY ALL)
SELECT _batch_date AS batch_date,
    CASE WHEN NOT {is_valid_date_sql("_batch_date")} THEN 'bad_date'
        WHEN _batch_date IN (SELECT _batch_date FROM items WHERE video_id IS NULL) THEN 'null_ids'
        ELSE 'loaded' END AS status,
    coalesce(bronze_rows, 0) AS bronze_rows,
    videos_processed, unique_channels, total_views, avg_engagement_rate
FROM (SELECT DISTINCT batch_date AS _batch_date FROM landed_files)
LEFT JOIN loaded USING (_batch_date)
LEFT JOIN ({daily_summary_sql(deduplicate_sql(id_gate_sql("items")))}) USING (_batch_date)
"""

CATCH_UP_LAKE = f"""
WITH landed AS (SELECT DISTINCT _batch_date, video_id FROM {LANDED_ITEMS}),
offered AS (
    SELECT _batch_date, bool_or(keys.video_id IS NULL) AS rejected,
        count(stored.video_id) AS replaced, count(*) - replaced AS inserted
    FROM (FROM landed UNION SELECT _batch_date, video_id FROM {BRONZE_ITEMS}) keys
    LEFT JOIN video_snapshots stored USING (_batch_date, video_id) GROUP BY _batch_date
),
lacking AS (
    SELECT _batch_date, count(video_id) AS missing
    FROM landed ANTI JOIN video_snapshots USING (_batch_date, video_id) GROUP BY _batch_date
),
outcomes AS (
    SELECT _batch_date AS batch_date,
        CASE WHEN coalesce(missing, 0) = 0 THEN 'complete'
            WHEN rejected THEN 'null_ids' ELSE 'loaded' END AS status,
        if(status = 'complete', 0, records) AS bronze_appended,
        if(status = 'loaded', inserted, 0) AS silver_inserted,
        if(status = 'loaded', replaced, 0) AS silver_replaced
    FROM (SELECT DISTINCT batch_date AS _batch_date FROM landed_files WHERE {is_valid_date_sql("batch_date")})
    LEFT JOIN offered USING (_batch_date) LEFT JOIN lacking USING (_batch_date)
    LEFT JOIN (SELECT _batch_date, count(*) AS records FROM {LANDED_RESPONSES} GROUP BY ALL)
        USING (_batch_date)
)
SELECT *,
    (sum(bronze_appended) OVER so_far + (SELECT count(*) FROM bronze_responses))::BIGINT
        AS bronze_total,
    (sum(silver_inserted) OVER so_far + (SELECT count(*) FROM video_snapshots))::BIGINT
        AS silver_total
FROM outcomes WINDOW so_far AS (ORDER BY batch_date)
"""

PUBLISH_REPORTING_MODEL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY channel_id, version_no) AS channel_key,
        max_by(channel_title, version_no) OVER (PARTITION BY channel_id) AS title_now
    FROM ({CHANNEL_TITLE_HISTORY})
)
SELECT video_id, _batch_date, coalesce(channel_key, 0) AS channel_key, fact.channel_id, version_no,
    versions.channel_title AS title_then, title_now,
    min(_batch_date::DATE) OVER (PARTITION BY video_id) AS debut_date,
    view_count, like_count, comment_count
FROM video_snapshots fact LEFT JOIN versions ON fact.channel_id = versions.channel_id
    AND _batch_date::DATE >= valid_from AND coalesce(_batch_date::DATE < valid_to, true)
"""

RERUN_AFTER_STOP = f"""
WITH items AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY video_id) AS bronze_items
    FROM {id_gate_sql(_LATEST_LANDED_ITEMS)}
)
SELECT video_id, _batch_date, view_count, like_count, comment_count, bronze_items
FROM {deduplicate_sql("items")}
"""

LAYER_ROW_COUNTS = f"""
SELECT 'bronze' AS layer, count(*) AS "rows" FROM bronze_responses
UNION ALL SELECT 'silver', count(*) FROM video_snapshots
UNION ALL SELECT 'gold_channels', count(*) FROM ({GOLD_TOP_CHANNELS})
"""

LATEST_BATCH_SUMMARY = """
WITH latest AS (FROM video_snapshots QUALIFY rank() OVER (ORDER BY _batch_date DESC) = 1)
SELECT any_value(_batch_date) AS latest_batch, count(*) AS videos_in_latest_batch FROM latest
"""

LATEST_CHART = f"""
SELECT {_SILVER_VALUE_COLUMNS}, _batch_date, _silver_processed_at, 'silver' AS _layer
FROM video_snapshots QUALIFY rank() OVER (ORDER BY _batch_date DESC) = 1
"""

TOP_VIDEOS = f"""
SELECT (row_number() OVER (ORDER BY view_count DESC, video_id, _batch_date))::INT AS place,
    video_id, _batch_date, video_title, channel_title, view_count, {ENGAGEMENT_RATE} AS engagement_rate
FROM video_snapshots QUALIFY place <= 10
"""
