-- The messages that name their physical sensor.
SELECT (doc->>'$.sensor.id')::BIGINT AS sensor_id, broker_time
FROM {{message_documents}}
WHERE json_type(doc, '$.sensor.id') IN ('BIGINT', 'UBIGINT')
