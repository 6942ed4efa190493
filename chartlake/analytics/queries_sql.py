"""Brute-force DuckDB reference queries used to test the exact (non-approximate) reports."""

from chartlake.sources.datasets_sql import (
    BRONZE_ITEMS,
    ENGAGEMENT_RATE,
    parse_items_sql,
)

_LATEST_SNAPSHOTS = """(FROM video_snapshots
    QUALIFY _batch_date = max(_batch_date) OVER (PARTITION BY video_id))"""

_NUMBERED_BATCHES = """(SELECT *, dense_rank() OVER (ORDER BY _batch_date) AS batch
    FROM video_snapshots)"""

_CHANNEL_PAIRS = f"""
appearances AS (
    SELECT DISTINCT response_id, channel_id FROM {BRONZE_ITEMS} WHERE channel_id IS NOT NULL
),
channels AS (SELECT channel_id, count(*) AS responses FROM appearances GROUP BY ALL),
pairs AS (
    SELECT own.channel_id, other.channel_id AS related_channel_id, count(*) AS shared_responses
    FROM appearances own JOIN appearances other USING (response_id)
    WHERE own.channel_id <> other.channel_id GROUP BY ALL
)"""

TAG_USES = f"""
FROM (SELECT _batch_date, video_id, lower(trim(unnest(item.snippet.tags), ' ')) AS tag
    FROM {BRONZE_ITEMS})
WHERE tag <> ''
"""

CURRENT_VIDEOS = """
SELECT video_id, arg_max(channel_id, _batch_date) AS channel_id,
    arg_max(video_title, _batch_date) AS video_title,
    arg_max(category_id, _batch_date) AS category_id,
    arg_max(published_at, _batch_date) AS published_at,
    min(_batch_date)::DATE AS first_date, max(_batch_date)::DATE AS last_date,
    count(*) AS days_trending, arg_max(view_count, _batch_date) AS latest_views,
    max(view_count) AS peak_views, count(DISTINCT video_title) AS title_count
FROM video_snapshots GROUP BY video_id
"""

CHANNEL_TITLE_HISTORY = """
WITH daily AS (
    SELECT channel_id, _batch_date::DATE AS valid_from, channel_title FROM video_snapshots
    WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL
    GROUP BY channel_id, _batch_date, channel_title
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, _batch_date ORDER BY count(*) DESC, channel_title) = 1
), changes AS (
    FROM daily QUALIFY channel_title IS DISTINCT FROM
        lag(channel_title) OVER (PARTITION BY channel_id ORDER BY valid_from)
)
SELECT channel_id, (row_number() OVER history)::INT AS version_no, channel_title, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY channel_id ORDER BY valid_from)
"""

VIDEO_DAILY_GROWTH = """
SELECT now.video_id, now._batch_date,
    (now._batch_date::DATE - earlier._batch_date::DATE)::INT AS gap_days,
    now.view_count - earlier.view_count AS views_gained,
    now.like_count - earlier.like_count AS likes_gained, views_gained / gap_days AS views_per_day
FROM video_snapshots now ASOF LEFT JOIN video_snapshots earlier
    ON now.video_id = earlier.video_id AND now._batch_date > earlier._batch_date
"""

TRENDING_STREAKS = f"""
WITH marked AS (
    SELECT *, batch - 1 IS DISTINCT FROM lag(batch) OVER (PARTITION BY video_id ORDER BY batch)
        AS opens
    FROM {_NUMBERED_BATCHES}
)
SELECT video_id, streak_no, min(_batch_date)::DATE AS start_date,
    max(_batch_date)::DATE AS end_date, count(*) AS batches,
    arg_max(view_count, batch) - arg_min(view_count, batch) AS views_gained
FROM (SELECT *, (count_if(opens) OVER (PARTITION BY video_id ORDER BY batch))::INT AS streak_no
    FROM marked)
GROUP BY ALL
"""

CHART_TURNOVER = """
WITH charts AS (SELECT _batch_date, list(video_id) AS ids FROM video_snapshots GROUP BY ALL),
compared AS (
    SELECT *, lag(ids, 1, []) OVER (ORDER BY _batch_date) AS previous,
        coalesce(flatten(list(ids) OVER (
            ORDER BY _batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS seen
    FROM charts
)
SELECT _batch_date, len(ids) AS videos, videos - len(list_intersect(ids, seen)) AS debuts,
    len(list_intersect(ids, previous)) AS stayed, videos - debuts - stayed AS returned,
    len(previous) - stayed AS dropped
FROM compared
"""

TRENDING_RETENTION = """
SELECT date_trunc('week', debut)::DATE AS cohort_week,
    (_batch_date::DATE - debut)::INT AS age_days, count(*) AS observable,
    count(view_count) AS retained, retained / observable AS retention
FROM (SELECT video_id, min(_batch_date)::DATE AS debut FROM video_snapshots GROUP BY ALL)
JOIN (SELECT DISTINCT _batch_date FROM video_snapshots) ON _batch_date::DATE >= debut
LEFT JOIN video_snapshots USING (video_id, _batch_date)
GROUP BY cohort_week, age_days
"""

CHART_RANK_MOVES = f"""
WITH charts AS (
    FROM bronze_responses WHERE feed_id IS NOT NULL AND len(items) > 0
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, _batch_date ORDER BY response_id DESC, _ingested_at DESC) = 1
), places AS (
    SELECT feed_id, _batch_date, video_id, min(item_position) AS chart_position
    FROM {parse_items_sql("charts")} WHERE video_id IS NOT NULL GROUP BY ALL
)
SELECT today.*, earlier.chart_position AS previous_position,
    earlier.chart_position - today.chart_position AS places_gained
FROM places today LEFT JOIN places earlier
    ON today.feed_id = earlier.feed_id AND today.video_id = earlier.video_id
    AND today._batch_date::DATE = earlier._batch_date::DATE + 1
"""

CATEGORY_DAILY_TOP_VIDEOS = """
SELECT _batch_date, category_id,
    (row_number() OVER (peers ORDER BY view_count DESC, video_id))::INT AS place,
    video_id, video_title, view_count,
    view_count / nullif(sum(view_count) OVER peers, 0) AS view_share
FROM video_snapshots WINDOW peers AS (PARTITION BY _batch_date, category_id)
QUALIFY place <= 10
"""

CATEGORY_SHARE_TREND = """
WITH calendar AS (
    SELECT generate_series(min(_batch_date)::DATE, max(_batch_date)::DATE, INTERVAL 1 DAY)
    FROM video_snapshots
), grid AS (
    SELECT category_id, unnest((FROM calendar))::DATE AS report_date
    FROM (SELECT DISTINCT category_id FROM video_snapshots)
), counts AS (
    SELECT grid.*, count(*) FILTER (_batch_date::DATE = report_date) AS snapshots,
        count(video_id) AS week_snapshots
    FROM grid LEFT JOIN video_snapshots silver
        ON silver.category_id IS NOT DISTINCT FROM grid.category_id
        AND _batch_date::DATE BETWEEN report_date - 6 AND report_date
    GROUP BY ALL
)
SELECT category_id, report_date, snapshots,
    snapshots / nullif(sum(snapshots) OVER same_day, 0) AS day_share, week_snapshots,
    week_snapshots / nullif(sum(week_snapshots) OVER same_day, 0) AS week_share
FROM counts WINDOW same_day AS (PARTITION BY report_date)
"""

CHANNEL_LEADERBOARD = f"""
SELECT *, row_number() OVER ranking AS place,
    sum(total_views) OVER ranking / nullif(sum(total_views) OVER (), 0) AS cumulative_share
FROM (
    SELECT channel_id,
        any_value(channel_title ORDER BY _batch_date DESC, channel_title) AS channel_title,
        count(*) AS videos, sum(view_count)::BIGINT AS total_views,
        sum(like_count)::BIGINT AS total_likes
    FROM {_LATEST_SNAPSHOTS} WHERE channel_id IS NOT NULL GROUP BY channel_id
)
WINDOW ranking AS (ORDER BY total_views DESC, channel_id)
"""

CHANNEL_ALIAS_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT channel_id, nullif(lower(trim(channel_title, ' ')), '') AS title
    FROM video_snapshots WHERE channel_id IS NOT NULL
), reach(channel_id, other) AS (
    SELECT channel_id, channel_id FROM names
    UNION
    SELECT reach.channel_id, far.channel_id
    FROM reach JOIN names near ON near.channel_id = other JOIN names far USING (title)
)
SELECT reach.channel_id, min(other) AS group_id, count(DISTINCT other) AS group_channels,
    count(DISTINCT title) AS group_titles
FROM reach JOIN names ON names.channel_id = other GROUP BY ALL
"""

RELATED_CHANNELS = f"""
WITH {_CHANNEL_PAIRS}
SELECT channel_id, (row_number() OVER (PARTITION BY channel_id
        ORDER BY similarity DESC, shared_responses DESC, related_channel_id))::INT AS place,
    related_channel_id, shared_responses, similarity
FROM (
    SELECT pairs.*,
        shared_responses / (own.responses + other.responses - shared_responses) AS similarity
    FROM pairs JOIN channels own USING (channel_id)
    JOIN channels other ON other.channel_id = related_channel_id WHERE shared_responses >= 2
)
QUALIFY place <= 5
"""

CHANNEL_INFLUENCE = f"""
WITH RECURSIVE {_CHANNEL_PAIRS},
links AS (
    SELECT *, shared_responses / sum(shared_responses) OVER (PARTITION BY channel_id) AS share
    FROM pairs
), nodes AS (
    SELECT channel_id, count(share) AS neighbours, count(*) OVER () AS n
    FROM channels LEFT JOIN links USING (channel_id) GROUP BY channel_id
), ranks(step, channel_id, neighbours, score) AS (
    SELECT 0, channel_id, neighbours, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, channel_id, nodes.neighbours, 0.15 / n + 0.85 * (coalesce(received, 0)
        + sum(if(nodes.neighbours = 0, score, 0)) OVER () / n)
    FROM ranks JOIN nodes USING (channel_id)
    LEFT JOIN (SELECT related_channel_id AS channel_id, sum(score * share) AS received
        FROM ranks JOIN links USING (channel_id) GROUP BY related_channel_id) USING (channel_id)
    WHERE step < 20
)
SELECT channel_id, neighbours, score FROM ranks WHERE step = 20
"""

TAG_TRENDS = f"""
WITH daily AS (
    SELECT _batch_date, tag, count(DISTINCT video_id) AS videos
    FROM ({TAG_USES}) WHERE video_id IS NOT NULL GROUP BY ALL
)
SELECT today._batch_date, (row_number() OVER (
        PARTITION BY today._batch_date ORDER BY today.videos DESC, today.tag))::INT AS place,
    today.tag, today.videos, coalesce(earlier.videos, 0) AS previous_videos
FROM daily today LEFT JOIN daily earlier
    ON today.tag = earlier.tag AND today._batch_date::DATE = earlier._batch_date::DATE + 1
QUALIFY place <= 20
"""

ENGAGEMENT_CUBE = f"""
SELECT grouping(batch_month, category_id, definition)::INT AS rolled_up,
    batch_month, category_id, definition, count(*) AS snapshots,
    count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
    sum(view_count)::BIGINT AS total_views, avg({ENGAGEMENT_RATE}) AS avg_engagement_rate
FROM (SELECT *, _batch_date[:7] AS batch_month FROM video_snapshots)
GROUP BY CUBE (batch_month, category_id, definition) HAVING snapshots > 0
"""

DURATION_BAND_ENGAGEMENT = rf"""
WITH matched AS (
    SELECT *, regexp_extract(duration,
        '^P(?:(\d{{1,9}})D)?(?:T(?:(\d{{1,9}})H)?(?:(\d{{1,9}})M)?(?:(\d{{1,9}})S)?)?$',
        ['d', 'h', 'm', 's']) AS unit
    FROM {_LATEST_SNAPSHOTS}
), parsed AS (
    SELECT *, CASE WHEN concat(unit.d, unit.h, unit.m, unit.s) <> '' AND duration NOT LIKE '%T'
        THEN ('0' || unit.d)::BIGINT * 86400 + ('0' || unit.h)::BIGINT * 3600
            + ('0' || unit.m)::BIGINT * 60 + ('0' || unit.s)::BIGINT END AS length
    FROM matched
)
SELECT category_id,
    CASE WHEN length IS NULL THEN 'unknown' WHEN length = 0 THEN 'live'
        WHEN length <= 60 THEN 'short' WHEN length <= 1200 THEN 'medium' ELSE 'long' END AS band,
    count(*) AS videos, avg(length) AS avg_seconds, sum(view_count)::BIGINT AS total_views,
    1000 * sum(like_count) / nullif(total_views, 0) AS likes_per_thousand
FROM parsed GROUP BY category_id, band
"""

TIME_TO_TREND = """
SELECT category_id, count(*) AS videos, count(*) - count(usable) AS unusable,
    count(*) FILTER (usable <= 24) AS within_day,
    quantile_disc(usable, 0.5) AS median_hours, quantile_disc(usable, 0.9) AS p90_hours
FROM (
    SELECT category_id, (epoch(_batch_date::DATE) + 6 * 3600 - epoch(published_at)) / 3600 AS delay,
        if(delay >= 0, delay, NULL) AS usable
    FROM video_snapshots QUALIFY _batch_date = min(_batch_date) OVER (PARTITION BY video_id)
)
GROUP BY category_id
"""

PUBLISH_SLOT_PERFORMANCE = """
SELECT isodow(published)::INT AS publish_weekday, hour(published)::INT AS publish_hour,
    count(*) AS videos, avg(stay) AS avg_days_trending, median(peak) AS median_peak_views
FROM (
    SELECT timezone('UTC', arg_max(published_at, _batch_date)) AS published, count(*) AS stay,
        max(view_count) AS peak
    FROM video_snapshots GROUP BY video_id
)
WHERE published IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_OUTLIERS = """
WITH centred AS (
    SELECT video_id, _batch_date, category_id, like_count / view_count * 1000 AS rate,
        median(rate) OVER (PARTITION BY _batch_date, category_id) AS median_rate
    FROM video_snapshots WHERE view_count > 0 AND like_count > 0
)
SELECT *, median(abs(rate - median_rate)) OVER peers AS deviation,
    (rate - median_rate) / nullif(deviation, 0) AS score
FROM centred WINDOW peers AS (PARTITION BY _batch_date, category_id)
QUALIFY count(*) OVER peers >= 5 AND abs(score) > 6
"""
