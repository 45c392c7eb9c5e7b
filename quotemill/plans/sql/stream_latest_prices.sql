SELECT instrument, seq, ts, buy, sell, min(ts) OVER w AS first_ts, count(*) OVER w AS n_quotes
FROM stored_quotes
WHERE buy IS NOT NULL AND sell IS NOT NULL
WINDOW w AS (PARTITION BY instrument)
QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY ts DESC, seq DESC) = 1
