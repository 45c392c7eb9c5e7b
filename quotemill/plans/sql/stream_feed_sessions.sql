SELECT feed_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n_polls
FROM (
    SELECT *, count(*) FILTER (waited >= 14400) OVER (PARTITION BY feed_id ORDER BY captured_at, poll_id) AS session_no
    FROM (
        SELECT
            *,
            date_diff('second', lag(captured_at) OVER (PARTITION BY feed_id ORDER BY captured_at, poll_id), captured_at) AS waited
        FROM feed_polls
        WHERE status < 400
    )
)
GROUP BY feed_id, session_no
