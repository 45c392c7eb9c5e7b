SELECT *
FROM stored_quotes
WHERE buy IS NOT NULL AND sell IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY instrument, ts)
