SELECT country, threshold, count(*) AS readings, count(*) FILTER (value > threshold) AS alerts,
    count(DISTINCT sensor_id) FILTER (value > threshold) AS alerting_sensors
FROM (SELECT *, unnest([25, 50, 100, 150, 250]) AS threshold FROM sensor_readings)
WHERE metric = 'P2' AND event_time IS NOT NULL AND value IS NOT NULL
GROUP BY country, threshold
