SELECT
    seq, instrument, ts, buy, sell, prev_buy, prev_sell,
    buy - prev_buy AS buy_delta, sell - prev_sell AS sell_delta,
    CASE WHEN buy > prev_buy THEN 'up' ELSE 'down' END AS buy_mark,
    CASE WHEN sell > prev_sell THEN 'up' ELSE 'down' END AS sell_mark
FROM ${_quote_pairs}
WHERE changed
