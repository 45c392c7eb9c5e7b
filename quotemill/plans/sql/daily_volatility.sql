SELECT instrument, quote_date, volatility FROM ${stream_daily_stats}
