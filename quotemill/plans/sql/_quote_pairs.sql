SELECT *, coalesce(buy + sell + prev_buy + prev_sell IS NOT NULL AND (buy <> prev_buy OR sell <> prev_sell), false) AS changed
FROM (
    SELECT
        *,
        lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts,
        lag(buy) OVER w AS prev_buy, lag(sell) OVER w AS prev_sell,
        lead(ts) OVER w AS next_ts
    FROM stored_quotes
    WINDOW w AS (PARTITION BY instrument ORDER BY ts, seq)
)
