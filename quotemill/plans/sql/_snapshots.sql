SELECT *, CAST(len(records) AS INTEGER) AS n_records
FROM ${_parsed_polls}
WHERE status < 400 AND len(records) > 0
