SELECT feed_id, item_no, poll_id, stamp, instrument, buy, sell
FROM ${_feed_records}
QUALIFY rank() OVER (PARTITION BY feed_id ORDER BY captured_at DESC, poll_id DESC) = 1
