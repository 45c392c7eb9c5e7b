-- A channel stops at its first failure, or at its fourth refusal in a row within a wave of 10,000.
WITH offered AS (
    SELECT
        alert_id, channel,
        CASE WHEN status = 200 AND n_characters > 1000 THEN 413 ELSE status END AS status,
        (row_number() OVER (PARTITION BY channel ORDER BY alert_id) - 1) // 10000 AS wave
    FROM ${deliver_alerts}
    JOIN (SELECT DISTINCT alert_id, length(message) AS n_characters FROM alert_outbox) USING (alert_id)
), judged AS (
    SELECT *,
        coalesce(status NOT IN (200, 413), true)
        OR count(*) FILTER (status = 413) OVER (
            PARTITION BY channel, wave ORDER BY alert_id ROWS 3 PRECEDING
        ) = 4 AS trips
    FROM offered
), stopped AS (
    SELECT *, min(alert_id) FILTER (trips) OVER (PARTITION BY channel) AS stop_id FROM judged
)
SELECT
    alert_id, channel,
    CASE WHEN alert_id >= stop_id THEN 'parked' WHEN status = 413 THEN 'dead_letter' ELSE 'delivered' END AS state,
    CAST(CASE WHEN alert_id > stop_id THEN 0 ELSE 1 END AS BIGINT) AS n_attempts,
    CASE WHEN alert_id > stop_id THEN NULL ELSE status END AS last_status
FROM stopped
