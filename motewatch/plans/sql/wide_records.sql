WITH parsed AS (
    SELECT id, sensor, {{time_of_timestamp}} AS event_time,
        list_transform(['P1', 'P2', 'temperature', 'humidity'], lambda wanted: list_filter(
            list_transform(
                [e.value FOR e IN sensordatavalues IF e.value_type = wanted],
                lambda text: {{number_of_text}}
            ),
            lambda number: isfinite(number)
        )[1]) AS firsts
    FROM sensor_records
)
SELECT id AS record_id, sensor.id AS sensor_id, event_time, firsts[1] AS p1, firsts[2] AS p2,
    firsts[3] AS temperature, firsts[4] AS humidity, p2 > p1 AS pm_inverted
FROM parsed
WHERE event_time IS NOT NULL
