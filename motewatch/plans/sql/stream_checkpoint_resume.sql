WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        broker_time < TIMESTAMPTZ '2025-03-10 02:00:00Z' AS in_first_run
    FROM {{topic_readings}}
), judged AS (
    SELECT *,
        coalesce(
            window_start + INTERVAL 15 MINUTE <= max(event_time) FILTER (in_first_run) OVER (),
            false
        ) AS closed_by_first_run,
        window_start + INTERVAL 15 MINUTE <= max(event_time) OVER () AS closed
    FROM readings
)
SELECT window_start, country, metric, avg(value) AS avg_val, count(*) AS sample_count,
    CASE WHEN closed_by_first_run THEN 1 ELSE 2 END AS stored_by_run
FROM judged
WHERE closed AND (in_first_run OR NOT closed_by_first_run)
GROUP BY ALL
