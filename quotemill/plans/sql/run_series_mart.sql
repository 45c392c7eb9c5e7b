SELECT row_number() OVER (ORDER BY created_at, table_name, quote_date) AS metric_id, *
FROM (
    SELECT
        instrument || '_metrics' AS table_name, quote_date, avg(sell) AS mean_price, avg(sell) AS median_price,
        CAST(0 AS DOUBLE) AS price_change_avg, CAST(0 AS DOUBLE) AS price_volatility_avg,
        CASE WHEN min(ts) < TIMESTAMPTZ '2024-02-01 12:00:00+00'
            THEN TIMESTAMPTZ '2024-02-01 12:00:00+00' ELSE TIMESTAMPTZ '2024-03-03 00:00:00+00' END AS created_at
    FROM ${_dated_quotes}
    GROUP BY instrument, quote_date
)
