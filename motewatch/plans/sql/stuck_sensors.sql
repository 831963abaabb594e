WITH points AS (
    SELECT sensor_id, metric, event_time, max(value) AS value
    FROM {{finite_readings}}
    WHERE sensor_id IS NOT NULL AND metric IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY event_time)
        - row_number() OVER (PARTITION BY sensor_id, metric, value ORDER BY event_time) AS island
    FROM points
)
SELECT sensor_id, metric, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS points, value
FROM islands
GROUP BY sensor_id, metric, value, island
HAVING count(*) >= 6 AND ended_at >= started_at + INTERVAL 3 HOUR
