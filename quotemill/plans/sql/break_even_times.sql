WITH kept AS (
    SELECT * FROM stored_quotes WHERE 0 < buy AND buy <= sell QUALIFY seq = max(seq) OVER (PARTITION BY instrument, ts)
)
SELECT
    bought.seq, bought.instrument, bought.ts, bought.sell,
    min(later.ts) AS even_ts, arg_min(later.buy, later.ts) AS even_buy,
    CAST(epoch(min(later.ts)) - epoch(bought.ts) AS BIGINT) AS wait_seconds
FROM kept AS bought
LEFT JOIN kept AS later ON later.instrument = bought.instrument AND later.ts > bought.ts AND later.buy >= bought.sell
GROUP BY bought.seq, bought.instrument, bought.ts, bought.sell
