SELECT *
FROM (
    SELECT
        instrument, captured_at AS ts,
        TRY_CAST(round(CASE WHEN regexp_full_match(replace(texts.sell, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(texts.sell, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(texts.sell, ',', '') AS DOUBLE) END) AS INTEGER) AS sell_price,
        TRY_CAST(round(CASE WHEN regexp_full_match(replace(texts.buy, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(TRY_CAST(replace(texts.buy, ',', '') AS DOUBLE))
            THEN TRY_CAST(replace(texts.buy, ',', '') AS DOUBLE) END) AS INTEGER) AS buy_price
    FROM ${_feed_records} AS records
    JOIN ${default_missing_price} AS texts USING (poll_id, item_no)
)
WHERE instrument IN ${_tracked} AND sell_price IS NOT NULL AND buy_price IS NOT NULL
EXCEPT
SELECT instrument, ts, sell_price, buy_price FROM legacy_quotes
