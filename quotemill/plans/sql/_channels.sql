SELECT instrument, channel, bool_or(has_both) AS both_configured
FROM (
    SELECT *, bool_or(channel_kind = 'personal') OVER w AND bool_or(channel_kind = 'group') OVER w AS has_both
    FROM subscriptions
    WHERE configured
    WINDOW w AS (PARTITION BY instrument, subscriber_id)
)
GROUP BY ALL
