WITH days AS (
    SELECT
        *,
        max(median_price) OVER (PARTITION BY instrument ORDER BY quote_date) AS peak,
        100 * (peak - median_price) / peak AS fall
    FROM ${_daily_prices}
), troughs AS (
    SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY fall DESC, quote_date) = 1
)
SELECT
    instrument, t.fall AS drawdown_pct,
    min(d.quote_date) FILTER (t.fall > 0 AND d.median_price = t.peak) AS peak_date,
    min(t.quote_date) FILTER (t.fall > 0) AS trough_date,
    min(d.quote_date) FILTER (t.fall > 0 AND d.median_price >= t.peak AND d.quote_date > t.quote_date) AS recovery_date
FROM troughs AS t
JOIN days AS d USING (instrument)
GROUP BY ALL
