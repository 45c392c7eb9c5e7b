SELECT
    mart.*,
    CASE WHEN late THEN 'late' WHEN lag(late) OVER (PARTITION BY instrument ORDER BY quote_date) THEN 'follows' END AS cause
FROM ${daily_mart} AS mart
LEFT JOIN (
    SELECT DISTINCT instrument, quote_date, true AS late
    FROM ${_arrivals}
    WHERE sell IS NOT NULL AND CAST(timezone('UTC', newest_ts) AS DATE) > quote_date
) USING (instrument, quote_date)
QUALIFY cause IS NOT NULL
