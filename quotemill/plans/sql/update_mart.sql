WITH days AS (
    SELECT
        instrument, CAST(timezone('UTC', ts) AS DATE) AS quote_date, median(sell) AS median_price, avg(sell) AS avg_sell,
        min(sell) AS min_price, max(sell) AS max_price, coalesce(stddev_samp(sell), 0) AS volatility,
        count(arrival_no) > 0 AS gained
    FROM (SELECT * FROM stored_quotes UNION ALL BY NAME SELECT * FROM ${load_raw_log})
    WHERE sell IS NOT NULL
    GROUP BY ALL
), fresh AS (
    SELECT
        * EXCLUDE (gained),
        coalesce(100 * (avg_sell - lag(avg_sell) OVER w) / nullif(lag(avg_sell) OVER w, 0), 0) AS price_change
    FROM days
    WINDOW w AS (PARTITION BY instrument ORDER BY quote_date)
    QUALIFY gained OR lag(gained) OVER w
)
SELECT
    coalesce(
        mart_id,
        (SELECT coalesce(max(mart_id), 0) FROM stored_mart)
            + row_number() OVER (PARTITION BY mart_id ORDER BY instrument, quote_date)
    ) AS mart_id,
    fresh.*, coalesce(created_at, TIMESTAMPTZ '2024-03-03 00:00:00+00') AS created_at
FROM fresh LEFT JOIN stored_mart USING (instrument, quote_date)
UNION ALL BY NAME
SELECT * FROM stored_mart ANTI JOIN fresh USING (instrument, quote_date)
