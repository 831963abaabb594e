WITH points AS (
    SELECT sensor_id, epoch(event_time)::BIGINT AS t, max(value) AS value
    FROM {{sensor_pm25}} GROUP BY ALL
), spans AS (
    SELECT *, least(t + 3600, lead(t) OVER (PARTITION BY sensor_id ORDER BY t)) AS t_end,
        (floor(t / 86400)::BIGINT + 1) * 86400 AS midnight
    FROM points
), parts AS (
    SELECT sensor_id, t, value, least(t_end, midnight) - t AS held FROM spans
    UNION ALL
    SELECT sensor_id, midnight, value, t_end - midnight FROM spans WHERE t_end > midnight
)
SELECT sensor_id, DATE '1970-01-01' + floor(t / 86400)::INTEGER AS day,
    sum(held)::BIGINT AS covered_seconds, sum(held * value) / sum(held) AS weighted_mean,
    coalesce(sum(held) FILTER (value > 150), 0)::BIGINT AS seconds_above
FROM parts
GROUP BY ALL
