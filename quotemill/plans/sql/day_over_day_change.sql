SELECT instrument, quote_date, avg_sell, price_change FROM ${daily_mart}
