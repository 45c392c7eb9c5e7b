SELECT
    instrument, channel, ts, buy, sell, prev_buy, prev_sell, buy - prev_buy AS buy_delta, sell - prev_sell AS sell_delta,
    strftime(timezone('Asia/Bangkok', ts), '%d/%m/%Y %H:%M') AS local_time,
    message, channel LIKE '%@push.example' AS delivered
FROM ${latest_pair}
JOIN ${render_alerts} USING (seq, instrument)
JOIN ${_channels} USING (instrument)
WHERE both_configured
