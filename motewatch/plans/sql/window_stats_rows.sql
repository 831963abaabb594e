SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    country, country_name, region, metric,
    avg(value) AS avg_val, min(value) AS min_val, max(value) AS max_val, count(*) AS sample_count
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM {{enrich_country}})
GROUP BY window_start, country, country_name, region, metric
