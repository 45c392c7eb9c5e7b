SELECT * FROM ${write_curve_clustered}
UNION ALL
SELECT seq, instrument, ts, buy, sell FROM ${load_raw_log}
