SELECT snapshot_id, record_index,
    coalesce(element->>'$.id', 'None') || '|' || coalesce(element->>'$.timestamp', 'None')
        AS msg_key,
    element::VARCHAR AS payload,
    CASE WHEN json_type(element, '$.sensordatavalues') = 'ARRAY'
        THEN json_array_length(element, '$.sensordatavalues')::INTEGER
    END AS measurements
FROM {{snapshot_elements}}
QUALIFY bool_and(json_exists(element, '$.id') AND json_exists(element, '$.timestamp'))
    OVER (PARTITION BY snapshot_id ORDER BY record_index)
