SELECT name, poll_id, body, n_records FROM ${fetch_and_land_feeds}
