SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM topic_messages
WHERE broker_time >= TIMESTAMPTZ '2025-03-10 01:00:00Z'
GROUP BY ALL
