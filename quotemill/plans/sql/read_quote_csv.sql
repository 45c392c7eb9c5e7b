SELECT file_id, record_no, instrument, buy, sell, stamp FROM ${_csv_records}
