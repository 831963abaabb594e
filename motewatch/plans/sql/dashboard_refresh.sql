SELECT 'country_series' AS panel, "time", metric AS label, value FROM {{country_series}}
UNION ALL SELECT 'region_series', * FROM {{region_series}}
UNION ALL SELECT 'top_countries', NULL, country, samples FROM {{top_countries}}
UNION ALL SELECT 'anomaly_count', NULL, NULL, anomalies FROM {{anomaly_count}}
UNION ALL SELECT 'recent_anomalies', event_time, country, value FROM {{recent_anomalies}}
