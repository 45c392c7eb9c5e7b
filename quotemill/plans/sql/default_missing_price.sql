SELECT
    poll_id, item_no,
    CASE WHEN json_exists(record, '$.Buy') THEN buy ELSE '0' END AS buy,
    CASE WHEN json_exists(record, '$.Sell') THEN sell ELSE '0' END AS sell
FROM ${_feed_records}
