SELECT
    min(seq) AS seq, instrument, ts, buy, sell, count(*) AS n_copies,
    count(*) OVER (PARTITION BY instrument, ts) > 1 AS conflict
FROM stored_quotes
GROUP BY instrument, ts, buy, sell
