WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        (broker_time >= TIMESTAMPTZ '2025-03-10 01:00:00Z')::INTEGER
        + (broker_time >= TIMESTAMPTZ '2025-03-10 02:00:00Z')::INTEGER
        + (broker_time >= TIMESTAMPTZ '2025-03-10 03:00:00Z')::INTEGER AS delivery
    FROM {{topic_readings}}
), judged AS (
    SELECT *, coalesce(window_start + INTERVAL 15 MINUTE <= max(event_time) OVER earlier, false)
        AS late
    FROM readings
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, country, count(*) FILTER (NOT late) AS counted, count(*) FILTER (late)
    AS dropped
FROM judged
GROUP BY ALL
