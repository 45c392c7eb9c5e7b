SELECT
    seq, instrument, ts, sell,
    100 * (sell - lag(sell) OVER w) / nullif(lag(sell) OVER w, 0) AS step_pct,
    CASE WHEN row_number() OVER w >= 5 THEN list_stddev_samp(list(sell) OVER (w ROWS 4 PRECEDING)) END AS rolling_stddev
FROM ${drop_null_prices}
WINDOW w AS (PARTITION BY instrument, quote_date ORDER BY ts, seq)
