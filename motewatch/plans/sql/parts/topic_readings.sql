-- The topic's measurements that have a time and a numeric value.
SELECT * FROM (
    SELECT
        broker_time, msg_partition, msg_offset,
        try_cast(doc->>'$.id' AS BIGINT) AS sensor_id,
        {{time_of_timestamp}} AS event_time,
        doc->>'$.location.country' AS country,
        doc->>'$.sensor.sensor_type.name' AS sensor_type,
        metric,
        {{number_of_text}} AS value
    FROM (
        SELECT *, doc->>'$.timestamp' AS timestamp,
            element->>'$.value' AS text, element->>'$.value_type' AS metric
        FROM (
            SELECT *, unnest(json_extract(doc, '$.sensordatavalues[*]')) AS element
            FROM {{message_documents}}
        )
    )
)
WHERE event_time IS NOT NULL AND value IS NOT NULL
