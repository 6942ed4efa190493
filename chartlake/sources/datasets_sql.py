"""DuckDB SQL fragments over a dataset's tables, shared by the reference queries."""

ENGAGEMENT_RATE = "round(like_count / greatest(view_count, 1) * 1000, 4)"

DEDUP_ORDER = """view_count DESC, like_count DESC, comment_count DESC, channel_id, published_at,
    video_title, channel_title, category_id, duration, definition"""


def parse_count_sql(expr: str) -> str:
    """Build SQL that parses a string as a 64-bit integer, or returns null if it is invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS BIGINT) END"


def parse_timestamp_sql(expr: str) -> str:
    """SQL for the instant that a text like 2024-01-31T23:59:59Z spells, or null."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')"
    matches_format = f"strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {expr}"
    return f"CASE WHEN {matches_format} THEN timezone('UTC', {parsed}) END"


def is_valid_date_sql(expr: str) -> str:
    """Build SQL that checks whether a string is a valid yyyy-MM-dd date."""
    return f"coalesce(strftime(try_strptime({expr}, '%Y-%m-%d'), '%Y-%m-%d') = {expr}, false)"


def parse_items_sql(responses: str) -> str:
    """Build SQL that explodes responses into typed item rows, keeping the response columns."""
    return f"""(
    SELECT *, item.id AS video_id, {parse_timestamp_sql("item.snippet.publishedAt")} AS published_at,
        item.snippet.channelId AS channel_id, trim(item.snippet.title, ' ') AS video_title,
        trim(item.snippet.channelTitle, ' ') AS channel_title,
        item.snippet.categoryId AS category_id,
        coalesce({parse_count_sql("item.statistics.viewCount")}, 0) AS view_count,
        coalesce({parse_count_sql("item.statistics.likeCount")}, 0) AS like_count,
        coalesce({parse_count_sql("item.statistics.commentCount")}, 0) AS comment_count,
        item.contentDetails.duration AS duration,
        coalesce(item.contentDetails.definition, 'unknown') AS definition
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
            generate_subscripts(items, 1)::INT AS item_position FROM {responses}))"""


def deduplicate_sql(source: str) -> str:
    """Build SQL that keeps the first row per video and batch date, ranked by ``DEDUP_ORDER``."""
    return f"""(FROM {source}
    QUALIFY row_number() OVER (PARTITION BY video_id, _batch_date ORDER BY {DEDUP_ORDER}) = 1)"""


def upsert_sql(source: str) -> str:
    """Build SQL that returns the stored snapshots with ``source`` upserted."""
    return f"""(FROM video_snapshots ANTI JOIN {source} USING (video_id, _batch_date)
    UNION ALL BY NAME FROM {source})"""


def id_gate_sql(items: str) -> str:
    """Build SQL that keeps only items from batch dates with no null video ids."""
    return f"(FROM {items} QUALIFY bool_and(video_id IS NOT NULL) OVER (PARTITION BY _batch_date))"


BRONZE_ITEMS = parse_items_sql("bronze_responses")

LATEST_INGESTS = """(FROM bronze_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY _ingested_at DESC) = 1)"""

# One row per JSON response, plus one row with a null response per corrupt file. A file's first
# JSON value is found by taking the shortest prefix that is valid JSON.
LANDED_JSON = f"""(
    SELECT batch_date AS _batch_date, unnest(CASE json_type(value)
        WHEN 'OBJECT' THEN [value] WHEN 'ARRAY' THEN value::JSON[] ELSE [NULL] END) AS response
    FROM (
        SELECT batch_date, (CASE WHEN json_valid(body) THEN body ELSE left(body, list_filter(
            list_transform(split(body, ''), lambda c, i: CASE WHEN c IN ('}}', ']') THEN i END),
            lambda i: json_valid(left(body, i)))[1]) END)::JSON AS value
        FROM landed_files
        WHERE {is_valid_date_sql("batch_date")} AND regexp_matches(body, '\\S')))"""

LANDED_RESPONSES = f"""(
    SELECT _batch_date, response IS NULL AS is_corrupt, (response ->> 'feedId')::BIGINT AS feed_id,
        response ->> 'etag' AS etag, (response ->> 'fetchMillis')::BIGINT AS fetch_millis,
        response ->> '$.error.code' AS error_code, (response ->> 'error') IS NOT NULL AS has_error,
        from_json(response -> 'items', '[{{"id": "TEXT",
            "snippet": {{"publishedAt": "TEXT", "channelId": "TEXT", "title": "TEXT",
                "channelTitle": "TEXT", "categoryId": "TEXT", "tags": ["TEXT"]}},
            "statistics": {{"viewCount": "TEXT", "likeCount": "TEXT", "commentCount": "TEXT"}},
            "contentDetails": {{"duration": "TEXT", "definition": "TEXT"}}}}]') AS items
    FROM {LANDED_JSON})"""

LANDED_ITEMS = parse_items_sql(LANDED_RESPONSES)
