SELECT *, {{colour_of_anomalies}} AS severity
FROM (
    SELECT country_code, country_name,
        (SELECT count(*) FROM {{shown_anomalies}} WHERE country = country_code) AS anomalies,
        (
            SELECT count(*) FROM served_anomalies
            WHERE country = country_code
                AND event_time >= TIMESTAMPTZ '2025-03-09 12:00:00Z'
                AND event_time < TIMESTAMPTZ '2025-03-09 18:00:00Z'
        ) AS previous_anomalies
    FROM countries
)
