"""DDL schemas for API responses, the silver table and the operational tables."""

# One video on a chart. The API returns every leaf field as a string, including counts.
ITEM = """STRUCT<
    id: STRING,
    snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, channelTitle: STRING,
                    categoryId: STRING, description: STRING, tags: ARRAY<STRING>>,
    statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>,
    contentDetails: STRUCT<duration: STRING, definition: STRING>>"""

# The known fields of a raw response. Bronze also keeps fields that are not listed here.
RESPONSE = f"""
    kind STRING, etag STRING, feedId BIGINT, fetchMillis BIGINT,
    pageInfo STRUCT<totalResults: BIGINT, resultsPerPage: BIGINT>,
    error STRUCT<code: BIGINT, message: STRING>,
    items ARRAY<{ITEM}>"""

_SNAPSHOT_VALUES = """
    video_id STRING, published_at TIMESTAMP, channel_id STRING, video_title STRING,
    channel_title STRING, category_id STRING, view_count BIGINT, like_count BIGINT,
    comment_count BIGINT, duration STRING, definition STRING"""

# A silver row without the derived columns.
SNAPSHOT = f"{_SNAPSHOT_VALUES}, _batch_date STRING, _silver_processed_at TIMESTAMP"

SILVER = f"""{_SNAPSHOT_VALUES},
    published_year INT, published_month INT, published_date DATE, engagement_rate DOUBLE,
    _batch_date STRING, _silver_processed_at TIMESTAMP, _layer STRING"""

LANDED_FILE = "file_id BIGINT, batch_date STRING, landed_at TIMESTAMP, body STRING"

BRONZE_RESPONSE = f"""
    response_id BIGINT, feed_id BIGINT, etag STRING, items ARRAY<{ITEM}>, _corrupt_record STRING,
    _ingested_at TIMESTAMP, _batch_date STRING, _source_system STRING, _layer STRING"""

BATCH_RUN = """
    run_id BIGINT, feed_id BIGINT, batch_date STRING, trigger_type STRING, rerun_of BIGINT,
    started_at TIMESTAMP, ended_at TIMESTAMP, status STRING"""

ACTIVITY_RUN = """
    activity_run_id BIGINT, run_id BIGINT, feed_id BIGINT, activity STRING, started_at TIMESTAMP,
    ended_at TIMESTAMP, status STRING, error_code STRING, error_message STRING"""

METRIC_POINT = (
    "feed_id BIGINT, ts TIMESTAMP, metric STRING, value BIGINT, received_at TIMESTAMP"
)

ALERT_RULE = """
    rule_name STRING, metric STRING, aggregation STRING, window_minutes INT, slide_minutes INT,
    threshold BIGINT, severity INT, enabled BOOLEAN"""

LAKE_FILE = "path STRING, layer STRING, table_name STRING, size_bytes BIGINT, changed_at TIMESTAMP"

LIVE_FILE = "path STRING"
