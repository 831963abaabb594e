SELECT msg_partition, msg_offset, broker_time
FROM topic_messages
QUALIFY msg_key IS NULL
    OR row_number() OVER (PARTITION BY msg_key ORDER BY broker_time, msg_partition, msg_offset) = 1
