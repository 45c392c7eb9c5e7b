WITH quotes AS ${_last_two_sided}, grid AS (
    SELECT
        instrument,
        to_timestamp(3600 * unnest(generate_series(
            CAST(ceil(epoch(min(ts)) / 3600) AS BIGINT), CAST(floor(epoch(max(ts)) / 3600) AS BIGINT)
        ))) AS grid_time
    FROM quotes
    GROUP BY instrument
)
SELECT grid.instrument, grid_time, buy, sell, date_diff('second', ts, grid_time) AS age_seconds
FROM grid
ASOF JOIN quotes ON grid.instrument = quotes.instrument AND grid_time >= ts
WHERE age_seconds <= 86400
