SELECT raw_stamp AS stamp, compact, ts FROM ${_checked_raw}
