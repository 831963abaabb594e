SELECT latitude, longitude, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start,
    count(*) FILTER (metric = 'P2' AND value > 150) AS alerts,
    max(value) FILTER (metric = 'P2') AS peak,
    max(value) FILTER (metric = 'humidity' AND value BETWEEN 0 AND 100) AS max_humidity,
    max_humidity >= 90 AS foggy
FROM {{finite_readings}}
WHERE located
GROUP BY 1, 2, 3
HAVING alerts > 0
