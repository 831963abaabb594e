WITH clocked AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER (
            ORDER BY epoch_us(broker_time) // 30000000
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM {{topic_readings}}
)
SELECT delay_minutes, count(window_end) AS readings,
    count(*) FILTER (window_end <= newest - to_minutes(delay_minutes)) AS lost,
    count(DISTINCT window_end) FILTER (window_end <= newest - to_minutes(delay_minutes))
        AS windows_hit
FROM (SELECT unnest([0, 5, 10, 30, 60]) AS delay_minutes) LEFT JOIN clocked ON true
GROUP BY delay_minutes
