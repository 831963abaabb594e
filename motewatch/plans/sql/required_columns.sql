SELECT *, window_start IS NOT NULL AND window_end IS NOT NULL AND metric IS NOT NULL AS accepted
FROM stored_window_stats
