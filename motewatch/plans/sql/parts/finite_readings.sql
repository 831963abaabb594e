-- The archived readings that have a time and a finite value, with their hour, day and cell.
SELECT *,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    (event_time AT TIME ZONE 'UTC')::DATE AS day,
    {{position_is_valid}} AS located,
    try_cast(floor(16 * latitude) AS INTEGER) AS cell_y,
    try_cast(floor(16 * longitude) AS INTEGER) AS cell_x
FROM sensor_readings
WHERE event_time IS NOT NULL AND isfinite(value)
