SELECT poll_id, feed_id, captured_at, n_records FROM ${_snapshots}
