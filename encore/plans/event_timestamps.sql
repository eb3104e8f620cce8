-- epoch milliseconds and the zone-less timestamp
SELECT ts, epoch_ms(ts) AS start_time FROM log_events
