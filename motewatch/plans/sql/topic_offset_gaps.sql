SELECT msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER in_order - 1 AS last_missing,
    lead(msg_offset) OVER in_order - msg_offset - 1 AS missing,
    broker_time AS time_before, lead(broker_time) OVER in_order AS time_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
