SELECT kind AS route, instrument, buy, sell, stamp, logged_at
FROM raw_quotes JOIN instruments USING (instrument)
WHERE tracked
