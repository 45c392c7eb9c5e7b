SELECT *, confirmed_at IS NULL AS overdue
FROM (
    SELECT
        alert_id, channel, queued_at,
        min(attempted_at) FILTER (status = 200 AND abs(date_diff('second', queued_at, attempted_at)) <= 600) AS confirmed_at
    FROM (SELECT DISTINCT * FROM alert_outbox)
    LEFT JOIN delivery_log USING (alert_id)
    GROUP BY ALL
)
