SELECT *, lag(sell_price) OVER w AS prev_sell, lag(buy_price) OVER w AS prev_buy
FROM legacy_quotes
WINDOW w AS (PARTITION BY instrument ORDER BY legacy_id)
QUALIFY lead(legacy_id) OVER w IS NULL
