SELECT 'stored' AS sink, * FROM stored_window_stats
UNION ALL
SELECT 'served', * FROM stored_window_stats WHERE metric IS NOT NULL
