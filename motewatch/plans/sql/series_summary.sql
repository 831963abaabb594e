SELECT kind, metric AS label, max("time") AS last_time,
    last(value ORDER BY "time", value) AS last_val, max(value) FILTER (kind = 'country') AS max_val
FROM (
    SELECT 'country' AS kind, * FROM {{country_series}}
    UNION ALL
    SELECT 'region', * FROM {{region_series}}
)
GROUP BY kind, metric
