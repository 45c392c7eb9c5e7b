SELECT
    instrument, min(ts) AS valid_from, max(ts) AS last_seen_at,
    lead(min(ts)) OVER (PARTITION BY instrument ORDER BY min(ts)) AS valid_to, buy, sell, count(*) AS n_quotes
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY instrument ORDER BY ts)
            - row_number() OVER (PARTITION BY instrument, buy, sell ORDER BY ts) AS island
    FROM ${_last_two_sided}
)
GROUP BY instrument, buy, sell, island
