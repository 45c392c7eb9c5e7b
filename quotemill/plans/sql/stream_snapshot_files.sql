WITH counts AS (
    SELECT poll_id, count(*) AS n_candidates, count(*) FILTER (buy IS NULL OR sell IS NULL) AS n_rejected
    FROM ${_feed_prices}
    GROUP BY ALL
), gains AS (
    SELECT poll_id, count(*) AS n_added, max(sell) AS max_sell
    FROM (
        SELECT *
        FROM ${stream_ingest} AS fed
        ANTI JOIN stored_quotes USING (instrument, ts)
        QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY poll_id, buy, sell) = 1
    )
    GROUP BY ALL
)
SELECT
    poll_id || '_' || strftime(timezone('UTC', captured_at), '%Y%m%d%H%M%S') || '.json' AS name,
    captured_at AS ts,
    CASE WHEN records IS NULL THEN 'broken' WHEN len(records) = 0 THEN 'empty' ELSE 'read' END AS state,
    coalesce(n_candidates, 0) AS n_candidates, coalesce(n_rejected, 0) AS n_rejected,
    coalesce(n_added, 0) AS n_added, max_sell
FROM ${_parsed_polls}
LEFT JOIN counts USING (poll_id)
LEFT JOIN gains USING (poll_id)
WHERE status < 400 AND body <> ''
