WITH places AS (
    SELECT sensor.id AS sensor_id, {{time_of_timestamp}} AS event_time, max(location) AS place
    FROM sensor_records
    WHERE sensor.id IS NOT NULL AND event_time IS NOT NULL
        AND location.country || location.latitude || location.longitude IS NOT NULL
    GROUP BY 1, 2
), moves AS (
    SELECT * FROM places
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY sensor_id ORDER BY event_time)
)
SELECT sensor_id, (row_number() OVER in_order)::INTEGER AS version,
    place.country, place.latitude, place.longitude,
    event_time AS valid_from, lead(event_time) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time)
