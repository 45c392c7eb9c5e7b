SELECT
    feed_id, CAST(timezone('UTC', captured_at) AS DATE) AS poll_date, count(*) AS n_polls,
    count(*) FILTER (status IS NULL) AS n_timeout,
    count(*) FILTER (status >= 400) AS n_error,
    count(*) FILTER (status < 400 AND len(records) = 0) AS n_empty,
    count(*) FILTER (status < 400 AND records IS NULL) AS n_broken,
    count(*) FILTER (status < 400 AND len(records) > 0) AS n_good,
    CAST(coalesce(sum(len(records)) FILTER (status < 400), 0) AS BIGINT) AS n_records,
    max(captured_at) FILTER (status < 400 AND len(records) > 0) AS last_good_at
FROM ${_parsed_polls}
GROUP BY ALL
