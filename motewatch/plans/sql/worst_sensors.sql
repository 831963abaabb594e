SELECT day, country, (row_number() OVER (
    PARTITION BY day, country ORDER BY alert_hours DESC, peak DESC, sensor_id
))::INTEGER AS place, sensor_id, alert_hours, peak
FROM (
    SELECT day, country, sensor_id, count(DISTINCT hour_start)::INTEGER AS alert_hours, max(value)
        AS peak
    FROM {{sensor_pm25}}
    WHERE value > 150 AND country IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
