SELECT
    seq, ts,
    strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS compact,
    strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS dashed
FROM stored_quotes
