WITH periods AS (
    SELECT *, CASE WHEN window_start < TIMESTAMPTZ '2025-03-07 00:00:00Z'
        THEN INTERVAL 1 HOUR ELSE INTERVAL 5 MINUTE
    END AS length
    FROM (SELECT DISTINCT * FROM stored_window_stats)
)
SELECT time_bucket(length, p.window_start) AS window_start,
    time_bucket(length, p.window_start) + length AS window_end, country, metric,
    sum(avg_val * sample_count) / sum(sample_count) AS avg_val,
    min(min_val) AS min_val, max(max_val) AS max_val, sum(sample_count)::BIGINT AS sample_count
FROM periods p
GROUP BY 1, 2, 3, 4
