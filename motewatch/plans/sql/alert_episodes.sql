WITH points AS (
    SELECT sensor_id, event_time, max(value) AS value FROM {{sensor_pm25}} GROUP BY ALL
),
marked AS (
    SELECT *,
        coalesce(
            lag(value) OVER in_order > 150
            AND event_time <= lag(event_time) OVER in_order + INTERVAL 90 MINUTE, false
        ) AS continues,
        coalesce(lead(event_time) OVER in_order <= event_time + INTERVAL 90 MINUTE, false)
            AS followed
    FROM points
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time)
)
SELECT sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
    max(value) AS peak, arg_max(followed, event_time) AS recovered
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sensor_id ORDER BY event_time)
        AS episode
    FROM marked
    WHERE value > 150
)
GROUP BY sensor_id, episode
