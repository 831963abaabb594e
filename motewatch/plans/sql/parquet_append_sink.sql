SELECT * FROM stored_window_stats
