SELECT
    instrument, count(*) AS n_quotes,
    count(*) FILTER (lateness > 0) AS n_late,
    count(*) FILTER (lateness > 7200) AS n_over_two_hours,
    median(lateness) FILTER (lateness > 0) AS median_lateness,
    max(lateness) FILTER (lateness > 0) AS max_lateness
FROM (SELECT instrument, date_diff('second', ts, newest_ts) AS lateness FROM ${_arrivals})
GROUP BY ALL
