-- A failing channel is probed in runs 1, 2 and 4. By run 4 all but the expired ones have recovered.
SELECT
    alert_id, channel,
    CAST(CASE
        WHEN status = 200 THEN 1
        WHEN alert_id = min(alert_id) OVER (PARTITION BY channel) THEN 3
        WHEN status = 401 THEN 0
        ELSE 1
    END AS BIGINT) AS n_attempts,
    CASE WHEN status = 200 THEN 1 WHEN status IS NULL THEN 4 END AS delivered_run,
    CASE WHEN status = 401 THEN 8 END AS next_run
FROM ${deliver_alerts}
