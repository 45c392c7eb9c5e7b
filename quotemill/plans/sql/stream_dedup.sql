SELECT instrument, ts, logged_at, raw_buy AS buy, raw_sell AS sell
FROM ${_checked_raw}
WHERE instrument IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY logged_at, raw_buy NULLS FIRST, raw_sell NULLS FIRST) = 1
