SELECT * FROM stored_quotes WHERE sell > 0 QUALIFY seq = max(seq) OVER (PARTITION BY instrument, ts)
