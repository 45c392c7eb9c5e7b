-- Without cluster, which is learned.
SELECT
    instrument, avg(CAST(changed AS INTEGER)) AS change_share,
    coalesce(avg(CAST(hour(timezone('Asia/Bangkok', ts)) NOT BETWEEN 9 AND 17 AS INTEGER)) FILTER (changed), 0) AS night_share,
    median(100 * (sell - buy) / sell) AS spread_pct
FROM (
    SELECT *, sell <> lag(sell) OVER (PARTITION BY instrument ORDER BY ts, seq) AS changed
    FROM stored_quotes
    WHERE buy > 0 AND buy <= sell
)
GROUP BY ALL
HAVING count(*) >= 20
