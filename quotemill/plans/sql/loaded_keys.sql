SELECT DISTINCT instrument, ts FROM stored_quotes
