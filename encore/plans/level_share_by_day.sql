-- distinct plays per day and level with the level's share of the day
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong'),
c AS (SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, level, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT play_date, level, plays, plays / sum(plays) OVER (PARTITION BY play_date) AS share FROM c
