SELECT *, CASE WHEN served_copies < stored_copies THEN 'insert' ELSE 'delete' END AS action
FROM (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_copies,
        count(*) FILTER (NOT is_stored) AS served_copies
    FROM (
        SELECT *, true AS is_stored FROM stored_anomalies
        UNION ALL
        SELECT *, false FROM served_anomalies
    )
    GROUP BY ALL
)
WHERE stored_copies <> served_copies
