WITH bands(category, low, high, fine_from, fine_to, coarse_from, coarse_to) AS (
    VALUES ('good', 0, 50, 0, 90, 0, 54),
        ('moderate', 51, 100, 91, 354, 55, 154),
        ('unhealthy for sensitive groups', 101, 150, 355, 554, 155, 254),
        ('unhealthy', 151, 200, 555, 1254, 255, 354),
        ('very unhealthy', 201, 300, 1255, 2254, 355, 424),
        ('hazardous', 301, 500, 2255, 3254, 425, 604)
), scales AS (
    SELECT 'P2' AS metric, category, low, high, fine_from AS first, fine_to AS last FROM bands
    UNION ALL
    SELECT 'P1', category, low, high, coarse_from, coarse_to FROM bands
), daily AS (
    SELECT latitude, longitude, day, metric, avg(hourly) AS mean,
        floor(round(avg(hourly) * CASE metric WHEN 'P2' THEN 10 ELSE 1 END, 6))::BIGINT AS steps
    FROM (
        SELECT latitude, longitude, day, metric, hour_start, avg(value) AS hourly
        FROM {{finite_readings}}
        WHERE located AND value >= 0
        GROUP BY ALL
    )
    GROUP BY latitude, longitude, day, metric
    HAVING count(*) >= 18
)
SELECT latitude, longitude, day,
    round(low + (steps - first) * (high - low) / (last - first))::BIGINT AS aqi,
    d.metric AS pollutant, mean, category
FROM daily d ASOF JOIN scales s ON d.metric = s.metric AND d.steps >= s.first
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, day ORDER BY aqi DESC, pollutant DESC
) = 1
