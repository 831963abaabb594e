WITH usable AS (SELECT DISTINCT * FROM stored_window_stats WHERE isfinite(avg_val))
SELECT level, (window_start AT TIME ZONE 'UTC')::DATE AS day, metric,
    CASE WHEN level <> 'all' THEN region END AS region,
    CASE WHEN level = 'country' THEN country END AS country,
    sum(avg_val * sample_count) / sum(sample_count) AS avg_val,
    min(min_val) AS min_val, max(max_val) AS max_val, sum(sample_count)::BIGINT AS sample_count
FROM (SELECT *, unnest(['country', 'region', 'all']) AS level FROM usable)
GROUP BY 1, 2, 3, 4, 5
