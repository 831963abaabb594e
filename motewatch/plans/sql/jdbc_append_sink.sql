SELECT * FROM stored_anomalies
