WITH s AS (
    SELECT window_start, country, max(max_val) AS stats_peak
    FROM stored_window_stats WHERE metric = 'P2' GROUP BY ALL HAVING stats_peak > 150
), a AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, country, max(value)
        AS alert_peak
    FROM stored_anomalies GROUP BY ALL
)
SELECT coalesce(s.window_start, a.window_start) AS window_start,
    coalesce(s.country, a.country) AS country, stats_peak, alert_peak,
    CASE WHEN alert_peak IS NULL THEN 'no_alert' WHEN stats_peak IS NULL THEN 'no_stats'
        ELSE 'peak_differs' END AS finding
FROM s FULL JOIN a ON s.window_start = a.window_start AND s.country IS NOT DISTINCT FROM a.country
WHERE stats_peak IS DISTINCT FROM alert_peak
