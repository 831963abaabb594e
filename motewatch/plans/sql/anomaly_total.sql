SELECT count(*) AS anomalies FROM stored_anomalies
