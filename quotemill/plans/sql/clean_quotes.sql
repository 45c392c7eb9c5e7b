SELECT
    *,
    CAST(day(timezone('UTC', ts)) AS INTEGER) AS day,
    CAST(month(timezone('UTC', ts)) AS INTEGER) AS month,
    CAST(year(timezone('UTC', ts)) AS INTEGER) AS year,
    CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
    CAST(minute(timezone('UTC', ts)) AS INTEGER) AS minute,
    CAST(second(timezone('UTC', ts)) AS INTEGER) AS second
FROM (
    SELECT
        instrument, raw_buy, raw_sell, raw_stamp, reject_reason,
        CASE WHEN reject_reason IS NULL THEN compact END AS stamp,
        CASE WHEN reject_reason IS NULL THEN ts END AS ts,
        CASE WHEN reject_reason IS NULL THEN buy END AS buy,
        CASE WHEN reject_reason IS NULL THEN sell END AS sell
    FROM ${_checked_raw}
)
