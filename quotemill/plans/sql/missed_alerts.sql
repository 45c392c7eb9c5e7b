WITH checks AS (
    SELECT
        instrument,
        to_timestamp(3600 * unnest(generate_series(
            CAST(floor(epoch(min(ts)) / 3600) AS BIGINT), CAST(floor(epoch(max(ts)) / 3600) AS BIGINT) + 1
        ))) AS checked_at
    FROM stored_quotes
    GROUP BY instrument
), announced AS (
    SELECT seq, count(*) AS n
    FROM checks
    ASOF JOIN (SELECT instrument, ts, max(seq) AS seq FROM stored_quotes GROUP BY ALL) AS q
        ON checks.instrument = q.instrument AND checked_at > ts
    GROUP BY seq
)
SELECT
    instrument,
    count(*) FILTER (changed) AS n_changes,
    count(*) FILTER (changed AND n IS NULL) AS n_missed,
    CAST(coalesce(sum(n) FILTER (changed), 0) AS BIGINT) AS n_announcements,
    CAST(coalesce(sum(n - 1) FILTER (changed), 0) AS BIGINT) AS n_repeats
FROM ${_quote_pairs}
LEFT JOIN announced USING (seq)
GROUP BY ALL
