SELECT
    instrument, CAST(row_number() OVER (PARTITION BY instrument ORDER BY seq DESC) AS INTEGER) AS place,
    seq, ts, buy, sell, date_diff('second', ts, max(ts) OVER (PARTITION BY instrument)) AS seconds_behind
FROM stored_quotes
QUALIFY place <= 2
