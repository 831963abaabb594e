WITH hourly AS (SELECT sensor_id, hour_start, avg(value) AS mean FROM {{sensor_pm25}} GROUP BY ALL)
SELECT a.sensor_id, a.hour_start, a.mean AS hour_mean, count(*)::INTEGER AS hours_present,
    CASE WHEN count(*) >= 18 THEN avg(b.mean) END AS day_mean
FROM hourly a
JOIN hourly b ON a.sensor_id = b.sensor_id
    AND epoch(a.hour_start) - epoch(b.hour_start) BETWEEN 0 AND 23 * 3600
GROUP BY 1, 2, 3
