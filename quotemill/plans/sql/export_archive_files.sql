SELECT
    kind, name,
    CASE WHEN name NOT IN ('', '.', '..') AND strlen(name) <= 255 AND NOT contains(name, chr(0))
        THEN strlen(content) END AS n_bytes,
    CASE WHEN n_bytes IS NOT NULL THEN sha256(content) END AS sha256
FROM (
    SELECT 'json' AS kind, name, body AS content FROM ${fetch_and_land_feeds}
    UNION ALL
    SELECT 'csv', name, content FROM ${archive_csv_files}
)
