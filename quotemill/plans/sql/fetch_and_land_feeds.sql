SELECT
    feed_id || '/' || strftime(timezone('UTC', captured_at), '%Y%m%d%H%M%S') || '.json' AS name,
    feed_id, captured_at, poll_id, body, n_records,
    captured_at = max(captured_at) OVER (PARTITION BY feed_id) AS is_latest
FROM ${_snapshots}
QUALIFY poll_id = max(poll_id) OVER (PARTITION BY feed_id, captured_at)
