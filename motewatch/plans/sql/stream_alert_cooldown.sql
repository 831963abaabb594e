WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT sensor_id, event_time, max(value) AS value
    FROM {{sensor_pm25}} WHERE value > 150 GROUP BY ALL
), notified AS (
    SELECT sensor_id, min(event_time) AS event_time FROM alerts GROUP BY ALL
    UNION ALL
    SELECT a.sensor_id, min(a.event_time)
    FROM notified n
    JOIN alerts a ON a.sensor_id = n.sensor_id AND a.event_time >= n.event_time + INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT sensor_id, event_time AS notified_at, value
FROM notified JOIN alerts USING (sensor_id, event_time)
