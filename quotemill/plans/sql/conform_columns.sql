SELECT
    CAST(NULL AS BIGINT) AS mart_id, instrument, quote_date, CAST(NULL AS DOUBLE) AS median_price, avg_sell,
    CAST(NULL AS DOUBLE) AS min_price, CAST(NULL AS DOUBLE) AS max_price, CAST(NULL AS DOUBLE) AS volatility,
    CAST(NULL AS DOUBLE) AS price_change, CAST(NULL AS TIMESTAMPTZ) AS created_at
FROM ${daily_average}
