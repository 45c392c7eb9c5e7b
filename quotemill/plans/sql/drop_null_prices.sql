SELECT seq, instrument, ts, buy, sell, quote_date FROM ${_dated_quotes} WHERE sell IS NOT NULL
