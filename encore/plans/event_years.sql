SELECT ts, CAST(year(epoch_ms(ts)) AS INTEGER) AS year FROM log_events
