SELECT instrument, quote_date, avg(sell) AS avg_sell FROM ${_dated_quotes} GROUP BY ALL
