SELECT
    seq, instrument, ts, buy, sell, lag(buy) OVER w AS prev_buy, lag(sell) OVER w AS prev_sell,
    buy - prev_buy AS buy_delta, sell - prev_sell AS sell_delta,
    strftime(timezone('Asia/Bangkok', ts), '%d/%m/%Y %H:%M') AS local_time
FROM ${_arrivals}
WHERE newest_ts IS NULL OR ts > newest_ts
WINDOW w AS (PARTITION BY instrument ORDER BY seq)
QUALIFY abs(buy_delta) + abs(sell_delta) > 0
