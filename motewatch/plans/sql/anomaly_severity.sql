SELECT *, {{colour_of_anomalies}} AS severity
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) AS period_start, count(*) AS anomalies
    FROM served_anomalies
    GROUP BY ALL
)
