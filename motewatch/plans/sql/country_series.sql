SELECT window_end AS "time", country AS metric, avg_val AS value
FROM {{shown_statistics}} s
WHERE s.metric = 'P2' AND country IS NOT NULL
ORDER BY 1
