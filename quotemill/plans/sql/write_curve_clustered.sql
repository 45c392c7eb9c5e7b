SELECT seq, instrument, ts, buy, sell FROM stored_quotes
