WITH weather AS (
    SELECT latitude, longitude, hour_start,
        avg(value) FILTER (metric = 'humidity' AND value BETWEEN 0 AND 100) AS h,
        avg(value) FILTER (metric = 'temperature' AND value BETWEEN -90 AND 60) AS t
    FROM {{finite_readings}}
    GROUP BY ALL
), observed AS (
    SELECT sensor_type, h, t, ln(1 + avg(value)) AS y
    FROM {{located_pm25}} JOIN weather USING (latitude, longitude, hour_start)
    WHERE value >= 0 AND sensor_type IS NOT NULL AND h + t IS NOT NULL
    GROUP BY sensor_type, latitude, longitude, hour_start, h, t
), humidity_fitted AS (
    -- Regressing on what temperature leaves unexplained of humidity gives humidity's own slope.
    SELECT *, nullif(regr_slope(y, h_alone) OVER (PARTITION BY sensor_type), 'NaN') AS b
    FROM (
        SELECT *, h - t * regr_slope(h, t) OVER (PARTITION BY sensor_type) AS h_alone FROM observed
    )
), fitted AS (
    SELECT *, regr_slope(y - b * h, t) OVER model AS c, regr_intercept(y - b * h, t) OVER model AS a
    FROM humidity_fitted
    WINDOW model AS (PARTITION BY sensor_type)
)
SELECT sensor_type, count(*) AS observations, min(a) AS intercept, min(b) AS humidity_slope,
    min(c) AS temperature_slope, sqrt(avg((y - a - b * h - c * t) ^ 2)) AS rmse
FROM fitted
GROUP BY sensor_type
HAVING count(*) >= 100
