SELECT 'live' AS table_name, * FROM ${daily_average}
UNION ALL
SELECT 'legacy', instrument, CAST(timezone('UTC', ts) AS DATE), avg(sell_price) FROM legacy_quotes GROUP BY ALL
