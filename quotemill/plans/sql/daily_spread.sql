SELECT
    instrument, quote_date, count(*) AS n_quotes, count(*) FILTER (sell < buy) AS n_crossed,
    min(sell - buy) FILTER (sell >= buy) AS min_spread,
    avg(sell - buy) FILTER (sell >= buy) AS avg_spread,
    max(sell - buy) FILTER (sell >= buy) AS max_spread,
    avg(100 * (sell - buy) / sell) FILTER (sell >= buy) AS avg_spread_pct
FROM ${_dated_quotes}
WHERE buy > 0 AND sell > 0
GROUP BY ALL
