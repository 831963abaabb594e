-- Both climate members of every post that is a JSON object.
SELECT request_id, received_at, doc->>'$.device_id' AS device_id, metric, {{number_of_text}}
    AS value
FROM (
    SELECT *, doc->>('$.' || metric) AS text
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
            unnest(['temperature', 'humidity']) AS metric
        FROM device_requests
    )
    WHERE json_type(doc) = 'OBJECT'
)
