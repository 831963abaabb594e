SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, country,
    count(*) AS stored_rows, count(*) AS served_rows
FROM stored_anomalies
GROUP BY ALL
