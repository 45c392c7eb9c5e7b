WITH RECURSIVE patterns AS (
    SELECT instrument, quote_date, list((hour, buy, sell) ORDER BY hour, buy, sell) AS pattern
    FROM (
        SELECT DISTINCT instrument, quote_date, hour(timezone('UTC', ts)) AS hour, buy, sell
        FROM ${_dated_quotes}
        WHERE buy > 0 AND sell > 0
    )
    GROUP BY ALL
    HAVING count(DISTINCT sell) >= 4
), links AS (
    SELECT DISTINCT a.instrument AS one, b.instrument AS other FROM patterns AS a JOIN patterns AS b USING (quote_date, pattern)
), reached AS (
    SELECT DISTINCT instrument, instrument AS member FROM stored_quotes
    UNION
    SELECT instrument, other FROM reached JOIN links ON member = one
)
SELECT instrument, min(member) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL
