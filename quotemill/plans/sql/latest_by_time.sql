SELECT *, CAST(row_number() OVER (PARTITION BY instrument ORDER BY ts DESC, seq DESC) AS INTEGER) AS place
FROM stored_quotes
QUALIFY place <= 2
