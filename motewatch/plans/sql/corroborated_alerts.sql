WITH peaks AS (
    SELECT latitude, longitude, hour_start, max(value) AS peak FROM {{located_pm25}} GROUP BY ALL
)
SELECT a.*, count(b.peak) AS neighbours, count(*) FILTER (b.peak > 150) AS neighbours_alerting,
    CASE WHEN neighbours = 0 THEN 'unchecked' WHEN neighbours_alerting > 0 THEN 'confirmed'
        ELSE 'doubtful' END AS verdict
FROM peaks a LEFT JOIN peaks b ON a.hour_start = b.hour_start AND a <> b AND {{km_from_a_to_b}} <= 5
WHERE a.peak > 150
GROUP BY 1, 2, 3, 4
