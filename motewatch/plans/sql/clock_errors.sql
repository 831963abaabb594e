SELECT sensor_id, count(*) AS readings,
    count(*) FILTER (lead_seconds > 60) AS ahead,
    count(*) FILTER (lead_seconds < -86400) AS behind,
    max(lead_seconds) AS greatest_lead_seconds,
    max(received_at) FILTER (lead_seconds NOT BETWEEN -86400 AND 60) AS last_wrong_at,
    max(lead_seconds) > 600 AS closes_windows_early
FROM (
    SELECT *, (floor(epoch(event_time)) - floor(epoch(received_at)))::BIGINT AS lead_seconds
    FROM sensor_readings
)
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id
HAVING ahead + behind > 0
