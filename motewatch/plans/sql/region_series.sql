SELECT window_end AS "time", region AS metric, avg(avg_val) AS value
FROM {{shown_statistics}} s
WHERE s.metric = 'P2' AND region IS NOT NULL
GROUP BY 1, 2
ORDER BY 1
