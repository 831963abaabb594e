SELECT a.* REPLACE (c.country_name AS country_name, c.region AS region),
    a.country_name IS DISTINCT FROM c.country_name OR a.region IS DISTINCT FROM c.region AS changed
FROM stored_anomalies a LEFT JOIN countries c ON country = country_code
