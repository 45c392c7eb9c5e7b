-- Without the counts of row groups, which only the written files can tell.
SELECT 'hour' AS lookup, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS cell, count(*) AS n_quotes
FROM stored_quotes
GROUP BY ALL
UNION ALL
SELECT 'price', CASE WHEN sell > 0 THEN CAST(floor(ln(sell) / ln(1.01)) AS BIGINT) END, count(*)
FROM stored_quotes
WHERE sell IS NOT NULL
GROUP BY ALL
