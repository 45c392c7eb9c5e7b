SELECT
    instrument, quote_date, page_no, n_pages, count(*) AS n_rows,
    '{"status":"success","data":[' || string_agg(item, ',' ORDER BY legacy_id DESC) || ']}' AS document
FROM (
    SELECT
        *,
        (row_number() OVER (PARTITION BY instrument, quote_date ORDER BY legacy_id DESC) + 99) // 100 AS page_no,
        (count(*) OVER (PARTITION BY instrument, quote_date) + 99) // 100 AS n_pages
    FROM ${_history_rows}
    WHERE item IS NOT NULL
)
GROUP BY ALL
