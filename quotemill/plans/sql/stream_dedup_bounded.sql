SELECT * FROM ${stream_dedup}
