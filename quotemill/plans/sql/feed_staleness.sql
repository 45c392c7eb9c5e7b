SELECT
    feed_id, instrument, count(*) AS n_records, count(*) - count(age) AS n_unreadable,
    count(*) FILTER (age > 86400) AS n_stale, avg(age) AS avg_age, max(age) AS max_age
FROM (
    SELECT
        *,
        record ->> '$.TimeUpdate' AS updated,
        try_strptime(updated, '%Y-%m-%dT%H:%M:%S') AS wall_clock,
        CASE WHEN strftime(wall_clock, '%Y-%m-%dT%H:%M:%S') = updated
            THEN date_diff('second', timezone('Asia/Bangkok', wall_clock), captured_at) END AS age
    FROM ${_feed_records}
    WHERE json_type(record, '$.GoldType') = 'VARCHAR'
)
GROUP BY ALL
