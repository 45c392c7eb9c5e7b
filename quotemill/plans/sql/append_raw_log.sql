SELECT nullif(instrument, '') AS instrument, nullif(buy, '') AS buy, nullif(sell, '') AS sell, nullif(stamp, '') AS stamp
FROM (
    SELECT instrument, buy, sell, stamp FROM raw_quotes
    UNION ALL
    SELECT instrument, buy, sell, stamp FROM ${_feed_records}
)
