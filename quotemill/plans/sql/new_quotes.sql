SELECT instrument, ts, buy, sell
FROM ${_checked_raw} AS logged
ANTI JOIN stored_quotes USING (instrument, ts)
WHERE reject_reason IS NULL
