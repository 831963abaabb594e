WITH copies AS (
    SELECT region, value, max(event_time) OVER () AS newest,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 5)))
            AS window_start
    FROM {{finite_readings}} LEFT JOIN countries ON country = country_code
    WHERE metric = 'P2'
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, region,
    avg(value) AS avg_val, max(value) AS max_val, count(*) AS sample_count
FROM copies
WHERE window_start + INTERVAL 70 MINUTE <= newest
GROUP BY window_start, region
