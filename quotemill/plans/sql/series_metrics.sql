SELECT
    instrument, CAST(timezone('UTC', ts) AS DATE) AS quote_date, avg(sell) AS mean_price, median(sell) AS median_price,
    coalesce(avg(step_pct), 0) AS price_change_avg, coalesce(avg(rolling_stddev), 0) AS price_volatility_avg
FROM ${rolling_volatility}
GROUP BY ALL
