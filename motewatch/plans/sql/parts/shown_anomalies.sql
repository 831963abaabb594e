-- The mirrored anomalies in the dashboard's period.
SELECT * FROM served_anomalies
WHERE event_time BETWEEN TIMESTAMPTZ '2025-03-09 18:00:00Z' AND TIMESTAMPTZ '2025-03-10 00:00:00Z'
