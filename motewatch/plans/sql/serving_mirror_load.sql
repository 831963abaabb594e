SELECT CASE WHEN accepted THEN 'served' ELSE 'rejected' END AS outcome,
    (window_end AT TIME ZONE 'UTC')::DATE AS day, metric, count(*) AS row_count,
    sum(sample_count)::BIGINT AS samples, count(DISTINCT country) AS countries
FROM {{required_columns}}
GROUP BY ALL
