-- distinct plays by level, gender and hour with rollup subtotals
WITH p AS (SELECT level, gender, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong'))
SELECT level, gender, hour, CAST(grouping(level) + grouping(gender) + grouping(hour) AS INTEGER) AS grouping_level, count(*) AS plays
FROM p GROUP BY ROLLUP (level, gender, hour)
