-- The statistics in the dashboard's period.
SELECT * FROM stored_window_stats
WHERE window_end BETWEEN TIMESTAMPTZ '2025-03-09 18:00:00Z' AND TIMESTAMPTZ '2025-03-10 00:00:00Z'
