WITH times AS (
    SELECT DISTINCT sensor_id, event_time FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND abs(epoch(event_time) - epoch(received_at)) <= 86400
), gaps AS (
    SELECT sensor_id, event_time AS last_before,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS first_after,
        (epoch(first_after) - epoch(last_before))::BIGINT AS gap_seconds
    FROM times
    QUALIFY first_after IS NOT NULL
), usual AS (
    SELECT sensor_id, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM gaps
    GROUP BY sensor_id
)
SELECT *
FROM gaps JOIN usual USING (sensor_id) WHERE gap_seconds > greatest(3600, 3 * usual_seconds)
