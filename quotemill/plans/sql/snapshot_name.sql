SELECT poll_id, feed_id || '/' || file_name AS name, file_name, captured_at
FROM (SELECT *, strftime(timezone('UTC', captured_at), '%Y%m%d%H%M%S') || '.json' AS file_name FROM feed_polls)
