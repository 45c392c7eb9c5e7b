SELECT instrument, quote_date, price_change_avg FROM ${series_metrics}
