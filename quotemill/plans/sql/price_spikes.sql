WITH centred AS (
    SELECT *, abs(sell - day_median) AS distance
    FROM ${drop_null_prices}
    JOIN (
        SELECT instrument, quote_date, (quantile_disc(sell, 0.5) - quantile_disc(-sell, 0.5)) / 2 AS day_median
        FROM ${drop_null_prices} GROUP BY ALL HAVING count(*) >= 5
    ) USING (instrument, quote_date)
)
SELECT seq, instrument, ts, sell, day_median, day_mad
FROM centred
JOIN (SELECT instrument, quote_date, (quantile_disc(distance, 0.5) - quantile_disc(-distance, 0.5)) / 2 AS day_mad FROM centred GROUP BY ALL)
    USING (instrument, quote_date)
WHERE distance > 6 * day_mad AND distance > abs(day_median) / 50
