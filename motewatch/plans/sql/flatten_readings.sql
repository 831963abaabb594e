SELECT id AS sensor_id, {{time_of_timestamp}} AS event_time, location.country,
    sensor.sensor_type.name AS sensor_type, element.value_type AS metric, {{number_of_text}}
        AS value
FROM (
    SELECT *, element.value AS text
    FROM (SELECT *, unnest(sensordatavalues) AS element FROM sensor_records)
)
