SELECT nullif(instrument, '') AS instrument, ts, buy, sell FROM ${_checked_raw} WHERE reject_reason IS NULL
