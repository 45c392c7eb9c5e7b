SELECT seq, ts, strftime(timezone('Asia/Bangkok', ts), '%d/%m/%Y %H:%M') AS local_time FROM stored_quotes
