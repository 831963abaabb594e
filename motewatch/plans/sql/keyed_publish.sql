SELECT coalesce(id::VARCHAR, 'None') || '|' || coalesce("timestamp", 'None') AS msg_key,
    to_json(sensor_records)::VARCHAR AS payload
FROM sensor_records
