-- DuckDB prints doubles without an exponent from 1e-4 up to 1e16.
SELECT
    seq, instrument,
    concat_ws(
        chr(10),
        coalesce(nullif(label, ''), instrument) || ' changed ' || strftime(timezone('Asia/Bangkok', ts), '%d/%m/%Y %H:%M'),
        'was: sell ' || prev_sell || ' buy ' || prev_buy,
        'sell ' || sell || ' ' || sell_mark || ' ' || sell_delta,
        'buy ' || buy || ' ' || buy_mark || ' ' || buy_delta
    ) AS message
FROM ${price_changes}
LEFT JOIN instruments USING (instrument)
