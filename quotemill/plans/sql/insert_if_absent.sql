SELECT instrument, ts, TRY_CAST(round(sell) AS INTEGER) AS sell_price, TRY_CAST(round(buy) AS INTEGER) AS buy_price
FROM ${_checked_raw}
WHERE reject_reason IS NULL AND instrument IN ${_tracked} AND sell_price IS NOT NULL AND buy_price IS NOT NULL
EXCEPT
SELECT instrument, ts, sell_price, buy_price FROM legacy_quotes
