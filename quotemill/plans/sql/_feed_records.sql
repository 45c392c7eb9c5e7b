SELECT
    *,
    record ->> '$.GoldType' AS instrument,
    record ->> '$.Buy' AS buy,
    record ->> '$.Sell' AS sell,
    strftime(timezone('UTC', captured_at), '%Y%m%d%H%M%S') AS stamp
FROM (
    SELECT
        poll_id, feed_id, captured_at,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS item_no,
        unnest(records) AS record
    FROM ${_snapshots}
)
