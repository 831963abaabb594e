WITH levels AS (
    SELECT sensor_id, hour_start, ln(1 + avg(value)) AS y
    FROM {{sensor_pm25}} WHERE value >= 0 GROUP BY ALL
), splits AS (
    SELECT sensor_id, hour_start AS shift_hour, count(*) OVER earlier AS hours_before,
        count(*) OVER later AS hours_after, avg(y) OVER later - avg(y) OVER earlier AS shift
    FROM levels
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY hour_start),
        earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * FROM splits
WHERE hours_before >= 12 AND hours_after >= 12
QUALIFY abs(shift) >= 0.7 AND row_number() OVER (
    PARTITION BY sensor_id ORDER BY hours_before * hours_after * shift * shift DESC, hours_before
) = 1
