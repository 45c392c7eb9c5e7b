SELECT
    feed_id, first(poll_id ORDER BY captured_at, poll_id) AS first_poll_id,
    min(captured_at) AS started_at, max(captured_at) AS last_failed_at, count(*) AS n_failed,
    last(next_at ORDER BY captured_at, poll_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (status < 400) OVER w AS answers_so_far, lead(captured_at) OVER w AS next_at
    FROM feed_polls
    WINDOW w AS (PARTITION BY feed_id ORDER BY captured_at, poll_id)
)
WHERE status IS NULL OR status >= 400
GROUP BY feed_id, answers_so_far
