SELECT *, max(ts) OVER (PARTITION BY instrument ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
FROM ${_dated_quotes}
