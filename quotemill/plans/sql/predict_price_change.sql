-- Without probability, which is learned.
SELECT instrument, ts, buy <> lag(buy) OVER w OR sell <> lag(sell) OVER w AS changed
FROM (
    SELECT *
    FROM stored_quotes
    WHERE buy IS NOT NULL AND sell IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY instrument, ts)
)
WINDOW w AS (PARTITION BY instrument ORDER BY ts)
QUALIFY changed IS NOT NULL AND ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
