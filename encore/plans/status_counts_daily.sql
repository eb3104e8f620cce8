-- events per day, method and status with the share of the day
WITH c AS (SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, method, status, count(*) AS events FROM log_events GROUP BY 1, 2, 3)
SELECT event_date, method, status, events, events / sum(events) OVER (PARTITION BY event_date) AS share_of_day FROM c
