WITH added AS (
    SELECT poll_id, instrument, ts, buy, sell
    FROM ${stream_ingest} AS fed
    ANTI JOIN stored_quotes USING (instrument, ts)
    QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY poll_id, buy, sell) = 1
), quotes AS (
    SELECT
        *,
        CAST(timezone('UTC', ts) AS DATE) AS quote_date,
        max({'ts': ts, 'seq': seq, 'buy': buy, 'sell': sell}) OVER earlier AS newest
    FROM (SELECT * FROM stored_quotes UNION ALL BY NAME SELECT * FROM added)
    WINDOW earlier AS (PARTITION BY instrument ORDER BY seq NULLS LAST, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), days AS (
    SELECT
        instrument, quote_date, count(poll_id) AS n_added, avg(sell) AS avg_sell,
        count(poll_id) FILTER (newest.ts < ts AND abs(buy - newest.buy) + abs(sell - newest.sell) > 0) AS n_alerts
    FROM quotes
    GROUP BY ALL
), audiences AS (
    SELECT instrument, count(*) AS n_served, count(*) FILTER (channel LIKE '%@push.example') AS n_reached
    FROM ${_channels}
    WHERE both_configured
    GROUP BY ALL
)
SELECT
    instrument, quote_date, n_added, n_alerts, n_alerts * coalesce(n_served, 0) AS n_messages,
    n_alerts * coalesce(n_reached, 0) AS n_delivered, avg_sell
FROM days LEFT JOIN audiences USING (instrument)
WHERE n_added > 0
