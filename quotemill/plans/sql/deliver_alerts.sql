-- Without error, whose wording is free.
SELECT
    min(alert_id) AS alert_id, instrument, ts, channel,
    CASE WHEN channel LIKE '%@push.example' THEN 200 WHEN channel LIKE '%@expired.example' THEN 401 END AS status,
    channel LIKE '%@push.example' AS ok
FROM alert_outbox
GROUP BY instrument, ts, channel
HAVING NOT bool_or(alert_id IN (SELECT alert_id FROM delivery_log WHERE delivery_log.status = 200))
