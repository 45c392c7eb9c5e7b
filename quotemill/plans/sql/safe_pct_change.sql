SELECT seq, coalesce(100 * (sell - buy) / nullif(buy, 0), 0) AS markup_pct FROM stored_quotes
