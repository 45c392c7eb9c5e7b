SELECT
    quote_date, CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
    CAST(row_number() OVER (PARTITION BY quote_date, direction ORDER BY abs(change_pct) DESC, instrument) AS INTEGER) AS place,
    instrument, median_price, change_pct
FROM (SELECT *, 100 * (median_price - prev_price) / prev_price AS change_pct FROM ${_daily_prices} WHERE follows_directly)
WHERE change_pct <> 0
QUALIFY place <= 5
