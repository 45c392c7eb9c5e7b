SELECT request_id, r.instrument, requested_at, ts, buy, sell, date_diff('second', ts, requested_at) AS age_seconds
FROM history_requests AS r
ASOF LEFT JOIN ${_last_two_sided} AS q ON r.instrument = q.instrument AND requested_at >= ts
