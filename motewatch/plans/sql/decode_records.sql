SELECT msg_partition, msg_offset, record.*
FROM (SELECT *, from_json(doc, {{record_structure}}) AS record FROM {{message_documents}})
