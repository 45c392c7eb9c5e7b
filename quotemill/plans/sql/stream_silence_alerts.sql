SELECT
    instrument, seq AS last_seq, ts AS last_ts,
    lead(ts) OVER (PARTITION BY instrument ORDER BY seq) AS resumed_at,
    CAST(epoch(coalesce(resumed_at, (SELECT max(ts) FROM stored_quotes))) - epoch(ts) AS BIGINT) AS silent_seconds
FROM ${_arrivals}
WHERE newest_ts IS NULL OR ts > newest_ts
QUALIFY silent_seconds > 86400
