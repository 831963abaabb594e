WITH places(parent, path, declared) AS (
    VALUES ('record', '$', ['id', 'timestamp', 'location', 'sensor', 'sensordatavalues']),
        ('location', '$.location', ['country', 'latitude', 'longitude']),
        ('sensor', '$.sensor', ['id', 'sensor_type'])
)
SELECT parent, member, count(*) AS messages, min(broker_time) AS first_seen,
    max(broker_time) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(json_keys(doc, path))) AS member
    FROM {{message_documents}}, places
)
WHERE NOT list_contains(declared, member)
GROUP BY ALL
