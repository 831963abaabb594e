SELECT sensor_id, event_time, country, sensor_type, metric, value FROM {{topic_readings}}
