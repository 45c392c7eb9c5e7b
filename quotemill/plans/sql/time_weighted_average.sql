WITH spans AS (
    SELECT
        instrument, sell, CAST(epoch(ts) AS BIGINT) AS since,
        lead(since) OVER (PARTITION BY instrument ORDER BY ts) AS next_since,
        CAST(floor(since / 86400) AS BIGINT) * 86400 + 86400 AS midnight,
        least(coalesce(next_since, midnight), since + 86400) AS until,
        CAST(timezone('UTC', ts) AS DATE) AS first_date
    FROM ${_last_positive}
)
SELECT instrument, quote_date, CAST(sum(stood) AS BIGINT) AS covered_seconds, sum(stood * sell) / sum(stood) AS weighted_sell
FROM (
    SELECT instrument, sell, first_date AS quote_date, least(until, midnight) - since AS stood FROM spans
    UNION ALL
    SELECT instrument, sell, first_date + 1, until - midnight FROM spans WHERE until > midnight
)
GROUP BY ALL
