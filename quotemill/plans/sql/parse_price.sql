SELECT raw_sell AS sell, checked.sell AS price FROM ${_checked_raw} AS checked
