SELECT
    CAST(coalesce(step_day, -1) AS INTEGER) AS weekday, CAST(coalesce(step_hour, -1) AS INTEGER) AS local_hour,
    count(*) AS n_steps, count(*) FILTER (sell <> previous) AS n_moves,
    avg(100 * abs(sell - previous) / previous) FILTER (sell <> previous) AS avg_move_pct
FROM (
    SELECT
        isodow(timezone('Asia/Bangkok', ts)) AS step_day, hour(timezone('Asia/Bangkok', ts)) AS step_hour,
        sell, lag(sell) OVER (PARTITION BY instrument ORDER BY ts, seq) AS previous
    FROM stored_quotes
    WHERE sell > 0
)
WHERE previous IS NOT NULL
GROUP BY CUBE (step_day, step_hour)
