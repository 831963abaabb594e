SELECT cell_y, cell_x, hour_start, count(*) AS sensors, avg(mean) AS avg_val, max(peak) AS max_val
FROM (
    SELECT cell_y, cell_x, hour_start, sensor_id, avg(value) AS mean, max(value) AS peak
    FROM {{sensor_pm25}}
    WHERE located
    GROUP BY ALL
)
GROUP BY ALL
