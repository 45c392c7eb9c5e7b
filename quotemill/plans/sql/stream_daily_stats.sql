SELECT
    instrument, quote_date, count(*) AS n_sells, median(sell) AS median_price, avg(sell) AS avg_sell,
    min(sell) AS min_price, max(sell) AS max_price, coalesce(stddev_samp(sell), 0) AS volatility
FROM ${drop_null_prices}
GROUP BY ALL
