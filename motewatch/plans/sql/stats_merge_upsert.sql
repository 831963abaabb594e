SELECT window_start, country, metric, sum(avg_val * sample_count) / sum(sample_count) AS avg_val,
    min(min_val) AS min_val, max(max_val) AS max_val, sum(sample_count)::BIGINT AS sample_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS action
FROM (
    SELECT window_start, country, metric, avg_val, min_val, max_val, sample_count, false AS is_new
    FROM (SELECT DISTINCT * FROM stored_window_stats)
    UNION ALL
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time), country, metric, value, value, value, 1, true
    FROM {{topic_readings}}
)
GROUP BY window_start, country, metric
