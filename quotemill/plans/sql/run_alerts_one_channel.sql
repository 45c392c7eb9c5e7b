SELECT
    instrument, ts, sell_price, buy_price, prev_sell, prev_buy,
    CASE
        WHEN ts IS NULL THEN 'no_data'
        WHEN prev_sell IS NULL THEN 'no_previous'
        WHEN sell_price = prev_sell AND buy_price = prev_buy THEN 'unchanged'
        ELSE 'sent'
    END AS outcome,
    CASE WHEN outcome = 'sent' THEN printf(
        e'%s changed\nwas: sell %d buy %d\nnow: sell %d buy %d', instrument, prev_sell, prev_buy, sell_price, buy_price
    ) END AS message
FROM instruments
LEFT JOIN ${_legacy_pairs} USING (instrument)
WHERE kind = 'board'
