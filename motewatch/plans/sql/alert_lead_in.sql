WITH used AS (SELECT sensor_id, event_time, epoch(event_time) AS t, value FROM {{sensor_pm25}}),
alerts AS (
    SELECT sensor_id, event_time, t, max(value) AS value FROM used WHERE value > 150 GROUP BY ALL
)
SELECT a.sensor_id, a.event_time, a.value, count(p.value) AS prior_count,
    avg(p.value) AS prior_mean, max(p.value) AS prior_max
FROM alerts a LEFT JOIN used p ON a.sensor_id = p.sensor_id AND p.t >= a.t - 7200 AND p.t < a.t
GROUP BY 1, 2, 3
