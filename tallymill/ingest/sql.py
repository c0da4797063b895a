"""DuckDB reference SQL for the ingestion queries. Queries that parse CSV text are tested in Python."""

DUPLICATE_DELIVERIES = """
SELECT sha256(content) AS source_sha256, octet_length(content) AS size_bytes, count(*) AS deliveries,
    count(DISTINCT source_path) AS distinct_paths, min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM csv_files GROUP BY content HAVING count(*) > 1
"""

MANIFEST_SCAN = """
WITH valid AS (SELECT manifest_path, CASE WHEN json_valid(body) THEN body END AS body FROM run_manifests),
objects AS (SELECT manifest_path, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body FROM valid)
SELECT manifest_path, body IS NOT NULL AS is_readable, body->>'stage' AS stage, body->>'raw_path' AS raw_path,
    CASE stage WHEN 'raw' THEN body->>'source_sha256' WHEN 'trusted' THEN body->>'raw_sha256' END AS sha256,
    CASE stage WHEN 'raw' THEN body->>'row_count' WHEN 'trusted' THEN body->>'row_count_read' END::BIGINT
        AS rows_read,
    CASE stage WHEN 'trusted' THEN body->>'row_count_valid' END::BIGINT AS rows_valid,
    CASE stage WHEN 'trusted' THEN body->>'row_count_rejected' END::BIGINT AS rows_rejected
FROM objects
"""

TRUSTED_REBUILD_PLAN = f"""
WITH runs AS MATERIALIZED ({MANIFEST_SCAN})
SELECT r.manifest_path, r.raw_path, count(t.manifest_path) AS trusted_manifests,
    CASE WHEN trusted_manifests = 0 THEN 'build' WHEN bool_or(t.sha256 = r.sha256) THEN 'skip'
        ELSE 'rebuild' END AS action,
    bool_and(coalesce(t.rows_read = r.rows_read AND t.rows_read = t.rows_valid + t.rows_rejected, false))
        FILTER (t.sha256 = r.sha256) AS counts_agree
FROM runs r LEFT JOIN runs t ON t.stage = 'trusted' AND t.raw_path = r.raw_path
WHERE r.stage = 'raw' GROUP BY 1, 2
"""
