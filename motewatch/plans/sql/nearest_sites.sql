WITH sites AS (
    SELECT DISTINCT latitude, longitude FROM sensor_readings WHERE {{position_is_valid}}
),
pairs AS (
    SELECT a.*, b.latitude AS neighbour_latitude, b.longitude AS neighbour_longitude,
        round(1000 * {{km_from_a_to_b}})::INTEGER AS distance_m
    FROM sites a JOIN sites b ON a <> b
)
SELECT latitude, longitude, (row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY distance_m, neighbour_latitude, neighbour_longitude
))::INTEGER AS place, neighbour_latitude, neighbour_longitude, distance_m
FROM pairs
WHERE distance_m <= 10000
QUALIFY place <= 3
