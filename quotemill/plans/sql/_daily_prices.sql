SELECT
    *,
    lag(median_price) OVER w AS prev_price,
    quote_date - lag(quote_date) OVER w = 1 AS follows_directly,
    row_number() OVER w AS day_no
FROM (SELECT instrument, quote_date, (quantile_disc(sell, 0.5) - quantile_disc(-sell, 0.5)) / 2 AS median_price FROM ${_dated_quotes} WHERE sell > 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY instrument ORDER BY quote_date)
