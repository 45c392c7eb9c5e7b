WITH loaded AS (
    SELECT 'quotes' AS table_name, count(*) AS n_rows, max(seq) AS last_id FROM stored_quotes
    UNION ALL SELECT 'legacy_quotes', count(*), max(legacy_id) FROM legacy_quotes
    UNION ALL SELECT 'daily_mart', count(*), max(mart_id) FROM stored_mart
)
SELECT 2 AS run_no, table_name, 'kept' AS outcome, n_rows, last_id FROM loaded
UNION ALL SELECT 1, table_name, 'created', 0, NULL FROM loaded
UNION ALL SELECT unnest([1, 2]), 'no_such_table', 'refused', NULL, NULL
