SELECT *, {{colour_of_anomalies}} AS severity
FROM (SELECT count(*) AS anomalies FROM {{shown_anomalies}})
