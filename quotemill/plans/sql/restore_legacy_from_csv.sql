SELECT instrument, ts, sell_price, buy_price
FROM (
    SELECT
        instrument,
        regexp_replace(stamp, '[-: ]', '', 'g') AS compact,
        CASE WHEN regexp_full_match(compact, '\d{14}') AND compact >= '0001'
            THEN timezone('UTC', try_strptime(compact, '%Y%m%d%H%M%S')) END AS ts,
        CASE WHEN regexp_full_match(replace(sell, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(sell, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(sell, ',', '') AS DOUBLE) END AS sell_number,
        CASE WHEN regexp_full_match(replace(buy, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(buy, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(buy, ',', '') AS DOUBLE) END AS buy_number,
        TRY_CAST(CASE layout WHEN 'feed' THEN round(sell_number) ELSE trunc(sell_number) END AS INTEGER) AS sell_price,
        TRY_CAST(CASE layout WHEN 'feed' THEN round(buy_number) ELSE trunc(buy_number) END AS INTEGER) AS buy_price
    FROM ${_csv_records}
    WHERE layout IN ('feed', 'scrape')
)
WHERE instrument <> '' AND ts IS NOT NULL AND sell_price IS NOT NULL AND buy_price IS NOT NULL
EXCEPT
SELECT instrument, ts, sell_price, buy_price FROM legacy_quotes
