SELECT
    logged_at, count(*) AS n_rows,
    count(*) FILTER (fault = 'untracked') AS n_untracked,
    count(*) FILTER (fault = 'bad_stamp') AS n_bad_stamp,
    count(*) FILTER (fault = 'bad_buy') AS n_bad_buy,
    count(*) FILTER (fault = 'bad_sell') AS n_bad_sell,
    count(*) FILTER (fault IS NULL AND place > 1) AS n_repeated,
    count(*) FILTER (fault IS NULL AND place = 1) AS n_accepted
FROM (
    SELECT
        logged_at,
        CASE WHEN instrument IN ${_tracked} THEN reject_reason ELSE 'untracked' END AS fault,
        row_number() OVER (PARTITION BY instrument, ts, reject_reason ORDER BY logged_at) AS place
    FROM ${_checked_raw}
)
GROUP BY ALL
