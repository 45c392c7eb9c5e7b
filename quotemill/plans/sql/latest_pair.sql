SELECT instrument, seq, ts, buy, sell, prev_seq, prev_ts, prev_buy, prev_sell, changed
FROM ${_quote_pairs}
WHERE next_ts IS NULL AND prev_seq IS NOT NULL
