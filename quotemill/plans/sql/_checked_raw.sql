SELECT
    *,
    CASE WHEN ts IS NULL THEN 'bad_stamp' WHEN buy IS NULL THEN 'bad_buy' WHEN sell IS NULL THEN 'bad_sell' END
        AS reject_reason
FROM (
    SELECT
        instrument, logged_at, buy AS raw_buy, sell AS raw_sell, stamp AS raw_stamp, compact,
        CASE WHEN regexp_full_match(compact, '\d{14}') AND compact >= '0001'
            THEN timezone('UTC', try_strptime(compact, '%Y%m%d%H%M%S')) END AS ts,
        CASE WHEN regexp_full_match(replace(buy, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(buy, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(buy, ',', '') AS DOUBLE) END AS buy,
        CASE WHEN regexp_full_match(replace(sell, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(sell, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(sell, ',', '') AS DOUBLE) END AS sell
    FROM (SELECT *, regexp_replace(stamp, '[-: ]', '', 'g') AS compact FROM raw_quotes)
)
