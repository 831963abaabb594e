SELECT region, metric, hour_of_day, count(*) AS sensors, avg(mean) AS avg_val
FROM (
    SELECT region, metric, hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, sensor_id,
        avg(value) AS mean
    FROM {{finite_readings}} LEFT JOIN countries ON country = country_code
    WHERE sensor_id IS NOT NULL AND metric IN ('P1', 'P2', 'temperature', 'humidity')
    GROUP BY ALL
)
GROUP BY ALL
