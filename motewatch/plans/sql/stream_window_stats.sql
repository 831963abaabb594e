SELECT * FROM {{window_stats_rows}}
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM {{topic_readings}})
