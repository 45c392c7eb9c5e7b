SELECT
    instrument, channel, ts, sell_price, buy_price, prev_sell, prev_buy, '3/3/2024 4:5' AS shown_time,
    printf(
        e'%s changed %s\nwas: sell %d buy %d\nnow: sell %d buy %d',
        instrument, shown_time, prev_sell, prev_buy, sell_price, buy_price
    ) AS message,
    channel LIKE '%@push.example' AS delivered
FROM ${_legacy_pairs}
JOIN ${_channels} USING (instrument)
WHERE sell_price <> prev_sell OR buy_price <> prev_buy
