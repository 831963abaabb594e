SELECT sensor.sensor_type.name AS sensor_type, element.value_type AS metric,
    count(*) AS measurements,
    count(*) FILTER (NOT timed) AS bad_time,
    count(*) FILTER (timed AND blank) AS missing,
    count(*) FILTER (timed AND NOT blank AND number IS NULL) AS not_numeric,
    count(*) FILTER (timed AND NOT isfinite(number)) AS not_finite,
    count(*) FILTER (timed AND isfinite(number)) AS usable
FROM (
    SELECT *, {{time_of_timestamp}} IS NOT NULL AS timed, element.value AS text,
        coalesce(trim(text), '') = '' AS blank, {{number_of_text}} AS number
    FROM (SELECT *, unnest(sensordatavalues) AS element FROM sensor_records)
)
GROUP BY 1, 2
