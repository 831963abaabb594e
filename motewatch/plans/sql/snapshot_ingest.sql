SELECT snapshot_id, record_index, record.*
FROM (SELECT *, from_json(element, {{record_structure}}) AS record FROM {{snapshot_elements}})
