SELECT
    coalesce(
        mart_id,
        (SELECT coalesce(max(mart_id), 0) FROM stored_mart)
            + row_number() OVER (PARTITION BY mart_id ORDER BY instrument, quote_date)
    ) AS mart_id,
    merged.*
FROM ${upsert_database_mart} AS merged
LEFT JOIN stored_mart USING (instrument, quote_date)
