SELECT *, coalesce(100 * (avg_sell - lag(avg_sell) OVER w) / nullif(lag(avg_sell) OVER w, 0), 0) AS price_change
FROM (
    SELECT
        instrument, period, CAST(date_trunc(period, quote_date) AS DATE) AS period_start, count(*) AS n_sells,
        median(sell) AS median_price, avg(sell) AS avg_sell, min(sell) AS min_price, max(sell) AS max_price,
        coalesce(stddev_samp(sell), 0) AS volatility
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM ${drop_null_prices})
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY instrument, period ORDER BY period_start)
