WITH offered AS MATERIALIZED (
    SELECT
        instrument, ts,
        instrument IS NULL OR reject_reason IS NOT NULL AS has_null,
        coalesce(length(instrument) > 10, false) AS too_long
    FROM ${_checked_raw} AS logged
    ANTI JOIN stored_quotes USING (instrument, ts)
), sound AS (
    SELECT instrument, ts FROM offered WHERE NOT has_null AND NOT too_long
), refusal AS (
    SELECT
        count(*) AS n_offered, count(*) FILTER (has_null) AS n_null, count(*) FILTER (too_long) AS n_too_long,
        (SELECT count(*) FROM stored_quotes) AS n_stored,
        (SELECT count(DISTINCT (instrument, ts)) FROM stored_quotes) AS n_keys
    FROM offered
    HAVING n_null + n_too_long > 0
)
SELECT 1 AS attempt_no, 'refused' AS outcome, * FROM refusal
UNION ALL
SELECT
    CAST(1 + (SELECT count(*) FROM refusal) AS INTEGER), 'published', (SELECT count(*) FROM sound), 0, 0,
    count(*), count(DISTINCT (instrument, ts))
FROM (SELECT instrument, ts FROM stored_quotes UNION ALL SELECT * FROM sound)
