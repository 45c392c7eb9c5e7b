SELECT
    seq, ts,
    CAST(day(timezone('UTC', ts)) AS INTEGER) AS day,
    CAST(month(timezone('UTC', ts)) AS INTEGER) AS month,
    CAST(year(timezone('UTC', ts)) AS INTEGER) AS year,
    CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
    CAST(minute(timezone('UTC', ts)) AS INTEGER) AS minute,
    CAST(second(timezone('UTC', ts)) AS INTEGER) AS second
FROM stored_quotes
