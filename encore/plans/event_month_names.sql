SELECT ts, strftime(epoch_ms(ts), '%b') AS month FROM log_events
