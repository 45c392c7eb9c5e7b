SELECT *, sell - ref_sell AS premium, 100 * (sell - ref_sell) / ref_sell AS premium_pct
FROM (
    SELECT
        q.seq, q.instrument, q.ts, q.sell,
        CASE WHEN date_diff('second', m.ts, q.ts) <= 86400 THEN m.ts END AS ref_ts,
        CASE WHEN date_diff('second', m.ts, q.ts) <= 86400 THEN m.sell END AS ref_sell
    FROM stored_quotes AS q
    ASOF LEFT JOIN (SELECT * FROM ${_last_positive} WHERE instrument = 'REF') AS m ON q.ts >= m.ts
    WHERE q.sell > 0 AND q.instrument <> 'REF' AND q.instrument IN (
        SELECT peer.instrument
        FROM instruments AS peer JOIN instruments AS market USING (product, grade)
        WHERE market.instrument = 'REF'
    )
)
