SELECT request_id, device_id,
    max(value) FILTER (metric = 'temperature') AS temperature,
    max(value) FILTER (metric = 'humidity') AS humidity,
    epoch_us(received_at) / 1e6 AS "timestamp"
FROM {{device_values}}
GROUP BY request_id, device_id, received_at
