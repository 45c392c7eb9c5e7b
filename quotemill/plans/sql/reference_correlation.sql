WITH returns AS (
    SELECT instrument, quote_date, (median_price - prev_price) / prev_price AS r FROM ${_daily_prices} WHERE follows_directly
)
SELECT
    own.instrument, count(*) AS n_days,
    CASE WHEN min(own.r) < max(own.r) AND min(market.r) < max(market.r) THEN corr(own.r, market.r) END AS correlation,
    CASE WHEN min(market.r) < max(market.r) THEN regr_slope(own.r, market.r) END AS beta
FROM returns AS own
JOIN returns AS market ON own.quote_date = market.quote_date AND market.instrument = 'REF'
WHERE own.instrument <> 'REF'
GROUP BY own.instrument
HAVING count(*) >= 5
