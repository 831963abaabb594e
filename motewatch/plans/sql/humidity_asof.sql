WITH humid AS (
    SELECT latitude, longitude, event_time, max(value) AS value
    FROM {{finite_readings}}
    WHERE metric = 'humidity' AND value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT record_id, sensor_id, p.event_time, p.value,
    CASE WHEN h.event_time >= p.event_time - INTERVAL 60 MINUTE THEN h.event_time END
        AS humidity_time,
    CASE WHEN h.event_time >= p.event_time - INTERVAL 60 MINUTE THEN h.value END AS humidity
FROM {{located_pm25}} p
ASOF LEFT JOIN humid h
    ON p.latitude = h.latitude AND p.longitude = h.longitude AND p.event_time >= h.event_time
