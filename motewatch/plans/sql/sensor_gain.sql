WITH RECURSIVE observed AS (
    SELECT sensor_id, (cell_y, cell_x, hour_start) AS spot, ln(1 + avg(value)) AS y
    FROM {{sensor_pm25}}
    WHERE located AND value >= 0
    GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY spot) >= 2
), fitted AS (
    SELECT *, 0 AS step, 0::DOUBLE AS bias FROM observed
    UNION ALL
    SELECT sensor_id, spot, y, step + 1, avg(y - spot_level) OVER (PARTITION BY sensor_id)
    FROM (
        SELECT *, avg(y - bias) OVER (PARTITION BY spot) AS spot_level FROM fitted WHERE step < 10
    )
)
SELECT sensor_id, count(*) AS observations, exp(min(bias)) AS gain
FROM fitted WHERE step = 10 GROUP BY ALL
