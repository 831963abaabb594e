SELECT r.*, country_name, region
FROM {{flatten_readings}} r LEFT JOIN countries ON country = country_code
WHERE event_time IS NOT NULL AND value IS NOT NULL
