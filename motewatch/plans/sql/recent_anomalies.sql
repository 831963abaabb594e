SELECT event_time, country, sensor_id, sensor_type, metric, value
FROM {{shown_anomalies}}
ORDER BY event_time DESC, sensor_id, value, country, sensor_type, metric
LIMIT 100
