SELECT
    instrument, quote_date,
    CASE
        WHEN m.mart_id IS NULL THEN 'missing'
        WHEN q.n_sells IS NULL THEN 'orphan'
        WHEN abs(m.avg_sell - q.avg_sell) <= 0.01 AND abs(m.min_price - q.min_price) <= 0.01
            AND abs(m.max_price - q.max_price) <= 0.01 THEN 'ok'
        ELSE 'stale'
    END AS state,
    m.mart_id, m.avg_sell AS stored_avg, q.avg_sell, coalesce(q.n_sells, 0) AS n_sells
FROM ${stream_daily_stats} AS q
FULL JOIN stored_mart AS m USING (instrument, quote_date)
