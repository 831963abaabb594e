-- The record schema, in the form that from_json takes.
'{"id": "BIGINT", "timestamp": "VARCHAR",
  "location": {"country": "VARCHAR", "latitude": "VARCHAR", "longitude": "VARCHAR"},
  "sensor": {"id": "BIGINT", "sensor_type": {"name": "VARCHAR"}},
  "sensordatavalues": [{"value": "VARCHAR", "value_type": "VARCHAR"}]}'
