SELECT location.country AS country, count(*) AS records, country_name, region
FROM sensor_records LEFT JOIN countries ON location.country = country_code
GROUP BY ALL
