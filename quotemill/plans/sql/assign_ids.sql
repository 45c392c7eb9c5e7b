SELECT *, (SELECT coalesce(max(seq), 0) FROM stored_quotes) + row_number() OVER (ORDER BY legacy_id) AS seq
FROM legacy_quotes
