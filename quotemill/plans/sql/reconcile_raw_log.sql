SELECT
    instrument, CAST(timezone('UTC', ts) AS DATE) AS quote_date, count(*) AS n_keys,
    count(*) FILTER (is_matched) AS n_matched,
    count(*) FILTER (is_stored AND NOT is_matched) AS n_different,
    count(*) FILTER (NOT is_stored) AS n_missing
FROM (
    SELECT
        instrument, ts,
        bool_or(EXISTS (FROM stored_quotes s WHERE s.instrument = r.instrument AND s.ts = r.ts)) AS is_stored,
        bool_or(EXISTS (
            FROM stored_quotes s WHERE s.instrument = r.instrument AND s.ts = r.ts AND s.buy = r.buy AND s.sell = r.sell
        )) AS is_matched
    FROM ${_checked_raw} AS r
    WHERE reject_reason IS NULL AND instrument IN ${_tracked}
    GROUP BY instrument, ts
)
GROUP BY ALL
