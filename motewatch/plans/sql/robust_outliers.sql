WITH used AS (SELECT * FROM sensor_readings WHERE isfinite(value)),
centres AS (
    SELECT sensor_id, metric, list_sort(list(value))[(count(*) + 1) // 2] AS median_val
    FROM used
    GROUP BY sensor_id, metric
    HAVING count(*) >= 20
), norms AS (
    SELECT sensor_id, metric, median_val,
        list_sort(list(abs(value - median_val)))[(count(*) + 1) // 2] AS spread
    FROM used JOIN centres USING (sensor_id, metric)
    GROUP BY sensor_id, metric, median_val
)
SELECT record_id, sensor_id, event_time, metric, value, median_val, spread
FROM used JOIN norms USING (sensor_id, metric)
WHERE spread > 0 AND abs(value - median_val) > 8 * spread
