WITH means AS (
    SELECT latitude, longitude, day, avg(value) AS mean FROM {{located_pm25}} GROUP BY ALL
),
grid_rows AS (
    SELECT *, floor(16 * latitude)::INTEGER + unnest([-2, -1, 0, 1, 2]) AS cell_y
    FROM (SELECT DISTINCT latitude, longitude FROM means)
), cells AS (
    SELECT cell_y, cell_x, (cell_y + 0.5) / 16 AS latitude, (cell_x + 0.5) / 16 AS longitude
    FROM (SELECT DISTINCT cell_y FROM grid_rows WHERE cell_y BETWEEN -1440 AND 1439),
        (SELECT unnest(range(-2880, 2880))::INTEGER AS cell_x)
), near AS (
    SELECT a.*, cell_x, {{km_from_a_to_b}} AS km
    FROM grid_rows a JOIN cells b USING (cell_y) WHERE km <= 10
)
SELECT day, cell_y, cell_x, count(*) AS sites,
    sum(mean / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS estimate
FROM means JOIN near USING (latitude, longitude)
GROUP BY ALL
