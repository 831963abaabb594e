SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, country, metric,
    avg(value) AS avg_val, min(value) AS min_val, max(value) AS max_val, count(*) AS sample_count
FROM {{finite_readings}}
GROUP BY ALL
