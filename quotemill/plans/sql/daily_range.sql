SELECT instrument, quote_date, min_price, max_price FROM ${stream_daily_stats}
