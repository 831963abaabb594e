WITH covered AS (
    SELECT sensor_id, day, list(DISTINCT hour(event_time AT TIME ZONE 'UTC')) AS present
    FROM {{finite_readings}}
    GROUP BY ALL
), calendar AS (
    SELECT sensor_id, DATE '2025-02-10' + unnest([0, 1, 2, 3, 4]) AS day
    FROM (SELECT DISTINCT sensor_id FROM sensor_readings WHERE sensor_id IS NOT NULL)
)
SELECT sensor_id, day, (len(marks) - 2)::INTEGER AS hours_covered,
    list_max([marks[i + 1] - marks[i] - 1 FOR i IN range(1, len(marks))])::INTEGER
        AS longest_silence
FROM (
    SELECT sensor_id, day, list_sort(coalesce(present, []) || [-1, 24]) AS marks
    FROM calendar LEFT JOIN covered USING (sensor_id, day)
)
