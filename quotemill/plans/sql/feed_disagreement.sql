WITH votes AS (
    SELECT feed_id, instrument, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, sell
    FROM ${_feed_prices}
    WHERE sell > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, instrument, hour ORDER BY ts DESC, poll_id DESC, item_no DESC) = 1
), compared AS (
    SELECT *, median(sell) OVER w AS consensus, 200 * abs(sell - consensus) > consensus AS is_off
    FROM votes
    WINDOW w AS (PARTITION BY instrument, hour)
    QUALIFY count(*) OVER w >= 3
)
SELECT
    feed_id, instrument, count(*) AS n_hours, count(*) FILTER (is_off) AS n_off,
    max(100 * abs(sell - consensus) / consensus) AS max_off_pct, max(hour) FILTER (is_off) AS last_off_hour
FROM compared
GROUP BY ALL
