SELECT
    * EXCLUDE (n_sells),
    coalesce(100 * (avg_sell - lag(avg_sell) OVER w) / nullif(lag(avg_sell) OVER w, 0), 0) AS price_change
FROM ${stream_daily_stats}
WINDOW w AS (PARTITION BY instrument ORDER BY quote_date)
ORDER BY instrument, quote_date
