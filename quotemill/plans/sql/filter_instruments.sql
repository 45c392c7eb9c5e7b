SELECT instrument, buy, sell, stamp, logged_at FROM raw_quotes WHERE instrument IN ${_tracked}
