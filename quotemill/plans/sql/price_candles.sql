SELECT
    instrument, CAST(timezone('Asia/Bangkok', ts) AS DATE) AS local_date,
    first(sell ORDER BY ts, seq) AS open_price, max(sell) AS high_price, min(sell) AS low_price,
    last(sell ORDER BY ts, seq) AS close_price,
    first(ts ORDER BY sell DESC, ts) AS high_at, first(ts ORDER BY sell, ts) AS low_at, count(*) AS n_quotes
FROM stored_quotes
WHERE sell > 0
GROUP BY ALL
