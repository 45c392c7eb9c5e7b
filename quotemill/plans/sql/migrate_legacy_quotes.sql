SELECT
    instrument, ts, buy, sell, origin,
    count(*) FILTER (origin = 'live') OVER w AS n_live,
    count(*) FILTER (origin = 'legacy') OVER w AS n_legacy
FROM (
    SELECT seq AS id, instrument, ts, buy, sell, 'live' AS origin FROM stored_quotes
    UNION ALL
    SELECT legacy_id, instrument, ts, nullif(buy_price, 0), nullif(sell_price, 0), 'legacy' FROM legacy_quotes
)
WINDOW w AS (PARTITION BY instrument, ts)
QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY origin = 'legacy', id) = 1
