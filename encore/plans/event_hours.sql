SELECT ts, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour FROM log_events
