WITH hourly AS (SELECT sensor_id, hour_start, avg(value) AS mean FROM {{sensor_pm25}} GROUP BY ALL),
pairs AS (
    SELECT *, lead(mean) OVER in_order AS next_mean,
        ((epoch(lead(hour_start) OVER in_order) - epoch(hour_start)) / 3600)::BIGINT AS apart
    FROM hourly
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY hour_start)
)
SELECT sensor_id, hour_start, mean AS value, false AS filled FROM hourly
UNION ALL
SELECT sensor_id, hour_start + to_hours(step),
    (mean * (apart - step) + next_mean * step) / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM pairs WHERE apart <= 6)
