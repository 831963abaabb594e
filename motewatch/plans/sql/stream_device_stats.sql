SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, device_id, metric,
    avg(value) AS avg_val, min(value) AS min_val, max(value) AS max_val, count(*) AS sample_count
FROM (SELECT *, max(received_at) OVER () AS newest FROM {{device_values}} WHERE isfinite(value))
WHERE window_start + INTERVAL 15 MINUTE <= newest
GROUP BY ALL
