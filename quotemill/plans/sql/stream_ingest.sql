SELECT poll_id, item_no, instrument, ts, buy, sell
FROM ${_feed_prices}
WHERE buy IS NOT NULL AND sell IS NOT NULL
