WITH RECURSIVE sites AS MATERIALIZED (
    SELECT latitude, longitude, row_number() OVER (ORDER BY latitude, longitude) AS id,
        bool_or(sensor_id IN (
            SELECT sensor_id FROM sensor_inspections
            WHERE faulty = 0 AND inspected_at >= TIMESTAMPTZ '2025-02-18 00:00:00Z'
        )) AS anchor
    FROM sensor_readings
    WHERE metric = 'P2' AND {{position_is_valid}}
    GROUP BY latitude, longitude
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM sites a JOIN sites b ON {{km_from_a_to_b}} <= 3
), rings AS (
    SELECT 0 AS hops, list(id) AS reached FROM sites WHERE anchor
    UNION ALL
    SELECT hops + 1, list(DISTINCT other)
    FROM (SELECT hops, len(reached) AS size, unnest(reached) AS id FROM rings) JOIN links USING (id)
    GROUP BY hops, size
    HAVING count(DISTINCT other) > size
)
SELECT latitude, longitude, min(hops) AS hops
FROM sites LEFT JOIN (SELECT hops, unnest(reached) AS id FROM rings) USING (id)
GROUP BY ALL
