SELECT *, CAST(timezone('UTC', ts) AS DATE) AS quote_date FROM stored_quotes
