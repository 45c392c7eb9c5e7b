SELECT instrument, ts, buy_number AS buy, sell_number AS sell
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(stamp, '\d{14}') AND stamp >= '0001'
            THEN timezone('UTC', try_strptime(stamp, '%Y%m%d%H%M%S')) END AS ts,
        CASE WHEN regexp_full_match(replace(buy, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(buy, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(buy, ',', '') AS DOUBLE) END AS buy_number,
        CASE WHEN regexp_full_match(replace(sell, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(sell, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(sell, ',', '') AS DOUBLE) END AS sell_number
    FROM ${_csv_records}
) AS records
WHERE n_fields = 10 AND length(instrument) <= 10 AND ts IS NOT NULL
    AND (records.buy IS NULL OR buy_number IS NOT NULL AND records.buy NOT LIKE '%,%')
    AND (records.sell IS NULL OR sell_number IS NOT NULL AND records.sell NOT LIKE '%,%')
    AND file_id IN (
        SELECT last(file_id ORDER BY modified_at, file_id) FROM csv_files WHERE layout = 'clean' GROUP BY path
    )
