WITH RECURSIVE spots AS MATERIALIZED (
    SELECT hour_start, cell_y, cell_x, max(value) AS peak, epoch(hour_start) / 3600 AS h,
        row_number() OVER (ORDER BY hour_start, cell_y, cell_x) AS id
    FROM {{located_pm25}}
    WHERE value > 150
    GROUP BY hour_start, cell_y, cell_x
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM spots a JOIN spots b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    WHERE abs(a.h - b.h) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 5759)
), linked AS (
    SELECT * FROM touching
    UNION
    SELECT linked.id, touching.other FROM linked JOIN touching ON linked.other = touching.id
)
SELECT arg_min(hour_start, id) AS first_hour, arg_min(s.cell_y, id) AS cell_y,
    arg_min(s.cell_x, id) AS cell_x, max(hour_start) AS last_hour, count(*) AS spots,
    count(DISTINCT (s.cell_y, s.cell_x)) AS cells, max(peak) AS peak
FROM spots s JOIN (SELECT id, min(other) AS event FROM linked GROUP BY id) USING (id)
GROUP BY event
