SELECT ts, CAST(day(epoch_ms(ts)) AS INTEGER) AS day FROM log_events
