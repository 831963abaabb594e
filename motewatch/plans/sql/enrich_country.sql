SELECT r.*, country_name, region
FROM {{valid_readings}} r LEFT JOIN countries ON country = country_code
