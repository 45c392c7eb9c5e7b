SELECT seq, changed FROM ${_quote_pairs}
