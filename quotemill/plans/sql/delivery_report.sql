SELECT
    channel, count(*) AS n_alerts, CAST(sum(attempts) AS BIGINT) AS n_attempts,
    count(*) FILTER (attempts = 0) AS n_untried,
    count(*) FILTER (successes > 0) AS n_delivered,
    count(*) FILTER (successes > 1) AS n_doubled,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT
        alert_id, channel, count(attempt_id) AS attempts, count(*) FILTER (status = 200) AS successes,
        min(greatest(date_diff('second', queued_at, attempted_at), 0)) FILTER (status = 200) AS delay
    FROM (SELECT DISTINCT * FROM alert_outbox)
    LEFT JOIN delivery_log USING (alert_id)
    GROUP BY ALL
)
GROUP BY ALL
