SELECT id, "timestamp", element.value_type, element.value
FROM (SELECT *, unnest(sensordatavalues) AS element FROM sensor_records)
