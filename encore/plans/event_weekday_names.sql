SELECT ts, rpad(dayname(epoch_ms(ts)), 9, ' ') AS weekday FROM log_events
