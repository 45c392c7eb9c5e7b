SELECT
    product, grade, hour_start, count(*) AS n_offers,
    min(sell) AS best_sell, first(instrument ORDER BY sell, instrument) AS best_seller,
    max(buy) AS best_buy, first(instrument ORDER BY buy DESC, instrument) AS best_buyer
FROM (
    SELECT *, to_timestamp(3600 * floor(epoch(ts) / 3600)) AS hour_start
    FROM stored_quotes JOIN instruments USING (instrument)
    WHERE buy > 0 AND buy <= sell AND kind = 'dealer' AND product IS NOT NULL AND grade IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument, hour_start ORDER BY ts DESC, seq DESC) = 1
)
GROUP BY ALL
