WITH raw_quotes AS (
    -- The logs' records stand in for the raw log, with their place in it as the time of logging.
    SELECT records.instrument, buy, sell, stamp, {'at': modified_at, 'path': path, 'record_no': record_no} AS logged_at
    FROM ${_csv_records} AS records
    JOIN csv_files USING (file_id)
    WHERE file_id IN (
        SELECT last(file_id ORDER BY modified_at, file_id) FROM csv_files WHERE layout = 'raw' GROUP BY path
    )
)
SELECT
    instrument, ts,
    (SELECT coalesce(max(seq), 0) FROM stored_quotes) + row_number() OVER (ORDER BY logged_at) AS seq,
    row_number() OVER (PARTITION BY instrument ORDER BY logged_at) AS arrival_no,
    buy, sell, logged_at.path AS path
FROM (
    SELECT *
    FROM ${_checked_raw}
    WHERE reject_reason IS NULL AND instrument IN ${_tracked}
    QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY logged_at) = 1
) AS logged
ANTI JOIN stored_quotes USING (instrument, ts)
