WITH due AS (
    SELECT DISTINCT instrument, ts, channel, true AS is_due FROM ${fan_out_alerts} WHERE both_configured
), queued AS (
    SELECT instrument, ts, channel, bool_or(alert_id IN (SELECT alert_id FROM delivery_log WHERE status = 200)) AS delivered
    FROM alert_outbox
    GROUP BY instrument, ts, channel
)
SELECT
    instrument, channel, count(is_due) AS n_due,
    count(is_due) FILTER (delivered) AS n_delivered,
    count(is_due) FILTER (NOT delivered) AS n_pending,
    count(is_due) FILTER (delivered IS NULL) AS n_unqueued,
    count(*) - count(is_due) AS n_undue,
    max(ts) FILTER (delivered IS NULL) AS last_unqueued_ts
FROM due FULL JOIN queued USING (instrument, ts, channel)
GROUP BY ALL
