SELECT seq, ts, quote_date FROM ${_dated_quotes}
