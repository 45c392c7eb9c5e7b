SELECT
    instrument, ts,
    (SELECT coalesce(max(seq), 0) FROM stored_quotes) + row_number() OVER (ORDER BY logged_at, ts, instrument) AS seq,
    row_number() OVER (PARTITION BY instrument ORDER BY logged_at, ts) AS arrival_no,
    buy, sell
FROM (
    SELECT *
    FROM ${_checked_raw}
    WHERE reject_reason IS NULL AND instrument IN ${_tracked}
    QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY logged_at, buy, sell) = 1
) AS logged
ANTI JOIN stored_quotes USING (instrument, ts)
