SELECT sensor.id AS sensor_id, min(event_time) OVER same AS first_seen, event_time AS last_seen,
    count(*) OVER same AS records, location.country, location.latitude, location.longitude,
    sensor.sensor_type.name AS sensor_type
FROM (SELECT *, {{time_of_timestamp}} AS event_time FROM sensor_records)
WHERE sensor.id IS NOT NULL AND event_time IS NOT NULL
WINDOW same AS (PARTITION BY sensor.id)
QUALIFY row_number() OVER (
    PARTITION BY sensor.id
    ORDER BY event_time DESC, id DESC NULLS LAST, location.country DESC NULLS LAST,
        location.latitude DESC NULLS LAST, location.longitude DESC NULLS LAST,
        sensor.sensor_type.name DESC NULLS LAST
) = 1
