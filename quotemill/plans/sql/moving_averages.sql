SELECT
    instrument, quote_date, avg_sell, avg(avg_sell) OVER seven AS avg_7d, avg(avg_sell) OVER thirty AS avg_30d,
    min(avg_sell) OVER thirty AS low_30d, max(avg_sell) OVER thirty AS high_30d,
    CAST(count(*) OVER thirty AS INTEGER) AS n_days_30d
FROM ${stream_daily_stats}
WINDOW
    seven AS (PARTITION BY instrument ORDER BY quote_date RANGE INTERVAL 6 DAYS PRECEDING),
    thirty AS (PARTITION BY instrument ORDER BY quote_date RANGE INTERVAL 29 DAYS PRECEDING)
