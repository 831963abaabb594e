SELECT coalesce(country_name, s.country) AS country, sum(sample_count)::BIGINT AS samples
FROM {{shown_statistics}} s
WHERE s.country IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 15
