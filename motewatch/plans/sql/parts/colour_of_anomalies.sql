-- The colour of the count in the column `anomalies`.
CASE WHEN anomalies = 0 THEN 'green' WHEN anomalies < 50 THEN 'orange' ELSE 'red' END
