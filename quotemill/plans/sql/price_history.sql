SELECT row_number() OVER (ORDER BY legacy_id DESC) AS row_no, legacy_id, instrument, ts, sell_price, buy_price
FROM legacy_quotes
ORDER BY row_no
