SELECT msg_partition, msg_offset, CASE
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
    WHEN doc IS NULL THEN 'malformed'
    WHEN {{time_of_timestamp}} IS NULL THEN 'bad_time'
    WHEN coalesce(json_array_length(doc, '$.sensordatavalues'), 0) = 0 THEN 'no_measurements'
    ELSE 'no_numeric_value'
END AS reason
FROM (SELECT *, doc->>'$.timestamp' AS "timestamp" FROM {{message_documents}})
ANTI JOIN {{topic_readings}} USING (msg_partition, msg_offset)
