SELECT sensor_id, event_time, country, country_name, region, sensor_type, metric, value,
    'HIGH_PM25' AS alert
FROM {{enrich_country}}
WHERE metric = 'P2' AND value > 150
