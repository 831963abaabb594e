WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 15 MINUTE, true)
        AS opens
    FROM stored_anomalies
    WINDOW in_order AS (PARTITION BY country ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY country ORDER BY event_time) AS incident
    FROM marked
)
SELECT country, min(event_time) AS first_alert, max(event_time) AS last_alert,
    count(*) AS alerts, max(value) AS peak
FROM numbered
GROUP BY country, incident
HAVING last_alert + INTERVAL 25 MINUTE <= (SELECT max(event_time) FROM stored_anomalies)
