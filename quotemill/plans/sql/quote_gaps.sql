SELECT *, median(gap_seconds) OVER (PARTITION BY instrument) AS usual_seconds
FROM (
    SELECT
        instrument, lag(ts) OVER (PARTITION BY instrument ORDER BY ts) AS gap_start, ts AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM ${loaded_keys}
)
QUALIFY gap_seconds > 3600 AND gap_seconds > 2.5 * usual_seconds
