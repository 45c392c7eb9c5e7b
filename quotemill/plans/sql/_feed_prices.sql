SELECT
    poll_id, feed_id, item_no, instrument, captured_at AS ts,
    CASE WHEN regexp_full_match(replace(buy, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(TRY_CAST(replace(buy, ',', '') AS DOUBLE))
        THEN TRY_CAST(replace(buy, ',', '') AS DOUBLE) END AS buy,
    CASE WHEN regexp_full_match(replace(sell, ',', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(TRY_CAST(replace(sell, ',', '') AS DOUBLE))
        THEN TRY_CAST(replace(sell, ',', '') AS DOUBLE) END AS sell
FROM ${_feed_records}
WHERE instrument IN ${_tracked}
