SELECT
    instrument, quote_date, CASE WHEN count(item) > 0 THEN 'success' ELSE 'error' END AS status, count(item) AS n_rows,
    coalesce(
        '{"status":"success","data":[' || string_agg(item, ',' ORDER BY legacy_id DESC) || ']}',
        '{"status":"error","message":"No data found"}'
    ) AS document
FROM ${_history_rows}
GROUP BY instrument, quote_date
