SELECT msg_partition, msg_offset, payload,
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.id')::BIGINT END
        AS record_id
FROM {{message_documents}}
