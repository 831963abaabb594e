SELECT 'iot_window_stats' AS table_name, country, count(*) AS stored_rows,
    count(metric) AS served_rows, sum(sample_count)::BIGINT AS readings
FROM {{stream_window_stats}}
GROUP BY country
UNION ALL
SELECT 'iot_anomalies', country, count(*), count(*), count(*) FROM {{anomaly_rows}} GROUP BY country
