SELECT mart_id, instrument, quote_date, median_price, avg_sell, min_price, max_price, volatility, price_change, created_at
FROM stored_mart
ORDER BY instrument, quote_date
