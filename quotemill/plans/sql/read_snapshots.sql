SELECT
    poll_id, item_no, record IS NULL AS corrupt,
    record ->> '$.GoldType' AS gold_type, record ->> '$.GoldCode' AS gold_code,
    record ->> '$.Buy' AS buy, record ->> '$.Sell' AS sell, record ->> '$.TimeUpdate' AS time_update,
    CASE WHEN json_type(record, '$.BuyChange') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(record ->> '$.BuyChange' AS DOUBLE) END AS buy_change,
    CASE WHEN json_type(record, '$.SellChange') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(record ->> '$.SellChange' AS DOUBLE) END AS sell_change,
    record ->> '$.PresentDate' AS present_date, record ->> '$.FxAsk' AS fx_ask, record ->> '$.FxBid' AS fx_bid,
    record ->> '$.Bid' AS bid, record ->> '$.Ask' AS ask,
    record ->> '$.QtyBid' AS qty_bid, record ->> '$.QtyAsk' AS qty_ask,
    record ->> '$.Discount' AS discount, record ->> '$.Premium' AS premium, record ->> '$.Increment' AS increment,
    record ->> '$.SourcePrice' AS source_price, record ->> '$.StrTimeUpdate' AS str_time_update
FROM (
    SELECT poll_id, item_no, record FROM ${_feed_records}
    UNION ALL
    SELECT poll_id, -1, NULL FROM ${_parsed_polls} WHERE status < 400 AND body IS NOT NULL AND records IS NULL
)
