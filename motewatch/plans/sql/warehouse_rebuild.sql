SELECT * FROM {{window_stats_rows}}
