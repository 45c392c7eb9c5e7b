SELECT poll_id, item_no, instrument, buy, sell, stamp FROM ${_feed_records}
