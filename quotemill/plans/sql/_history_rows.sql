SELECT
    instrument, quote_date, legacy_id,
    '{"id":' || legacy_id || ',"timestamp":"' || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S')
        || '","sell_price":' || sell_price || ',"buy_price":' || buy_price || '}' AS item
FROM (SELECT DISTINCT instrument, quote_date FROM history_requests WHERE instrument IS NOT NULL AND quote_date IS NOT NULL)
LEFT JOIN (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS quote_date FROM legacy_quotes) USING (instrument, quote_date)
