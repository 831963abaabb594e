SELECT region, count(*) AS anomalies FROM served_anomalies GROUP BY ALL
