SELECT table_name, time::DATE AS day,
    count(*) FILTER (NOT is_expired) AS live_rows,
    count(*) FILTER (is_expired) AS archived_rows,
    count(*) FILTER (NOT is_expired AND is_servable) AS served_rows
FROM (
    SELECT *, time < TIMESTAMP '2025-03-03' AS is_expired
    FROM (
        SELECT 'iot_window_stats' AS table_name, window_start AS time,
            metric IS NOT NULL AS is_servable
        FROM stored_window_stats
        UNION ALL
        SELECT 'iot_anomalies', event_time, true FROM stored_anomalies
    )
)
GROUP BY ALL
