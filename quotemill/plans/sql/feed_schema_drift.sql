SELECT
    CAST(timezone('UTC', captured_at) AS DATE) AS poll_date, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS n_records, count(DISTINCT feed_id) AS n_feeds, min(captured_at) AS first_seen_at
FROM (
    SELECT feed_id, captured_at, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM ${_feed_records}
)
GROUP BY ALL
