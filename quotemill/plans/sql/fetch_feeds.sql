SELECT poll_id, feed_id, url, captured_at, status, body FROM feed_polls
