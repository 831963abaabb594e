SELECT record_id, metric, sensor_id, event_time, received_at, value,
    count(*) OVER (PARTITION BY record_id, metric) AS deliveries
FROM {{finite_readings}}
WHERE record_id IS NOT NULL AND metric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id, metric
    ORDER BY received_at DESC, value DESC, event_time DESC, sensor_id DESC NULLS LAST
) = 1
