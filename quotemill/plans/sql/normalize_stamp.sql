SELECT raw_stamp AS stamp, compact FROM ${_checked_raw}
