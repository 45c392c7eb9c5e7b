SELECT instrument, quote_date, median_price FROM ${stream_daily_stats}
