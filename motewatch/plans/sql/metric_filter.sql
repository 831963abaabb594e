SELECT * FROM stored_window_stats WHERE metric = 'P2'
