-- Without forecast, which is learned.
SELECT instrument, quote_date, median_price AS actual, prev_price AS baseline
FROM ${_daily_prices}
WHERE follows_directly AND quote_date >= DATE '2024-02-01'
