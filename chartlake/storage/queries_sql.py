"""DuckDB reference queries used to test the storage reports."""

EXPIRED_FILES = """
SELECT path, layer, table_name, size_bytes, changed_at
FROM lake_files ANTI JOIN live_files USING (path)
WHERE layer IN ('silver', 'gold')
    AND changed_at < TIMESTAMPTZ '2024-03-04 00:00:00+00' - INTERVAL 168 HOURS
"""

STORAGE_BY_LAYER = """
SELECT *, bytes / nullif(sum(bytes) OVER (), 0) AS byte_share
FROM (SELECT layer, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes
    FROM lake_files GROUP BY layer)
"""

STORAGE_AUDIT = """
WITH listed AS (FROM lake_files WHERE layer <> 'raw'),
files AS (
    SELECT path, size_bytes, if(path IN (FROM live_files), 'live', 'dead') AS state FROM listed
    UNION SELECT path, 0, 'missing' FROM live_files ANTI JOIN listed USING (path)
)
SELECT regexp_extract(path, '(?s)(.*)/', 1) AS folder,
    count(*) FILTER (state = 'live') AS live_count,
    coalesce(sum(size_bytes) FILTER (state = 'live'), 0)::BIGINT AS live_bytes,
    count(*) FILTER (state = 'dead') AS dead_count,
    coalesce(sum(size_bytes) FILTER (state = 'dead'), 0)::BIGINT AS dead_bytes,
    count(*) FILTER (state = 'missing') AS missing_count,
    greatest(ceil(live_bytes / 134217728), least(live_count, 1))::BIGINT AS target_files,
    live_count > target_files AS needs_compaction
FROM files GROUP BY folder
"""
