WITH RECURSIVE days AS ${_daily_prices}, smoothed AS (
    SELECT instrument, day_no, quote_date, median_price, median_price AS smooth_price, CAST(NULL AS DOUBLE) AS variance
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT
        d.instrument, d.day_no, d.quote_date, d.median_price, 0.94 * s.smooth_price + 0.06 * d.median_price,
        CASE WHEN d.day_no = 2 THEN 1 ELSE 0.06 END * pow(100 * (d.median_price - d.prev_price) / d.prev_price, 2)
            + 0.94 * coalesce(s.variance, 0)
    FROM smoothed AS s
    JOIN days AS d ON d.instrument = s.instrument AND d.day_no = s.day_no + 1
)
SELECT instrument, quote_date, median_price, smooth_price, sqrt(variance) AS smooth_volatility FROM smoothed
