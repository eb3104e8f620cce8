-- one copy of each distinct log event row
SELECT DISTINCT * FROM log_events
