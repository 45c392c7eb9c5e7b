SELECT * EXCLUDE (n_sells), coalesce(100 * (avg_sell - lag(avg_sell) OVER w) / nullif(lag(avg_sell) OVER w, 0), 0) AS price_change, n_sells
FROM (
    SELECT
        instrument, quote_date, count(*) AS n_sells, median(sell) AS median_price, avg(sell) AS avg_sell,
        min(sell) AS min_price, max(sell) AS max_price, coalesce(stddev_samp(sell), 0) AS volatility
    FROM (SELECT * FROM ${_dated_quotes} QUALIFY seq = min(seq) OVER (PARTITION BY instrument, ts))
    WHERE sell IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY instrument ORDER BY quote_date)
