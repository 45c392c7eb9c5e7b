SELECT seq, channel, instrument, ts, both_configured FROM ${price_changes} JOIN ${_channels} USING (instrument)
