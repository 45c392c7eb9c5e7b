SELECT 'instrument_null' AS rule, * FROM raw_quotes WHERE instrument IS NULL
UNION ALL SELECT 'buy_null', * FROM raw_quotes WHERE buy IS NULL
UNION ALL SELECT 'sell_null', * FROM raw_quotes WHERE sell IS NULL
UNION ALL SELECT 'stamp_null', * FROM raw_quotes WHERE stamp IS NULL
UNION ALL SELECT 'instrument_too_long', * FROM raw_quotes WHERE length(instrument) > 10
UNION ALL SELECT 'stamp_too_long', * FROM raw_quotes WHERE length(stamp) > 20
UNION ALL SELECT 'duplicate_key', * FROM raw_quotes WHERE instrument IS NOT NULL AND stamp IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY instrument, stamp) > 1
