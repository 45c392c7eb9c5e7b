SELECT fetch_id, url, tries, status, outcome, CASE WHEN outcome = 'ok' THEN html END AS html
FROM (
    SELECT
        *,
        list_filter([1, 2, 3, 4, 5, 6], lambda n: statuses[n] NOT IN (500, 502, 503, 504))[1] AS final_try,
        coalesce(final_try, 6) AS tries,
        statuses[tries] AS status,
        CASE WHEN final_try IS NULL THEN 'gave_up' WHEN status < 400 THEN 'ok' ELSE 'failed' END AS outcome
    FROM page_fetches
)
