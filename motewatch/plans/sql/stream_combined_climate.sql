SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, metric,
    count(*) FILTER (from_feed) AS feed_samples, count(*) FILTER (NOT from_feed) AS device_samples,
    avg(value) AS avg_val
FROM (
    SELECT event_time, metric, value, true AS from_feed FROM {{topic_readings}}
    UNION ALL
    SELECT received_at, metric, value, false FROM {{device_values}}
)
WHERE isfinite(value) AND metric IN ('temperature', 'humidity')
GROUP BY ALL
