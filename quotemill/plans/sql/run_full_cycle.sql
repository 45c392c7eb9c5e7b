WITH added AS (
    SELECT instrument, ts, buy, sell
    FROM ${stream_ingest} AS fed
    ANTI JOIN stored_quotes USING (instrument, ts)
    WHERE poll_id IN (SELECT poll_id FROM ${fetch_and_land_feeds})
    QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY poll_id, buy, sell) = 1
), quotes AS (
    SELECT
        *,
        CASE WHEN sell IS NOT NULL THEN CAST(timezone('UTC', ts) AS DATE) END AS mart_day,
        max(mart_day) OVER (PARTITION BY instrument) AS last_day,
        lead(ts) OVER w IS NULL AND abs(buy - lag(buy) OVER w) + abs(sell - lag(sell) OVER w) > 0 AS alerts
    FROM (SELECT * FROM stored_quotes UNION ALL BY NAME SELECT * FROM added)
    WINDOW w AS (PARTITION BY instrument ORDER BY ts, seq)
)
SELECT
    instrument, count(*) - count(seq) AS n_added, count(*) AS n_quotes, count(DISTINCT mart_day) AS mart_days,
    avg(sell) FILTER (mart_day = last_day) AS last_avg_sell, count(*) FILTER (alerts) > 0 AS alerted
FROM quotes
GROUP BY ALL
