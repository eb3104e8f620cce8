-- seven-day blocks from 1 January, and the ISO week
SELECT ts, CAST(floor((dayofyear(epoch_ms(ts)) - 1) / 7) + 1 AS INTEGER) AS week, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS iso_week FROM log_events
