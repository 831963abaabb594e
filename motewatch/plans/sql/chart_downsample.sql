SELECT * FROM (
    SELECT country, metric, window_end AS "time", max(avg_val) AS value
    FROM stored_window_stats
    WHERE country IS NOT NULL AND metric IS NOT NULL AND isfinite(avg_val)
    GROUP BY ALL
)
WINDOW stretch AS (PARTITION BY country, metric, time_bucket(INTERVAL 6 HOUR, "time"))
QUALIFY 1 IN (
    row_number() OVER (stretch ORDER BY "time"),
    row_number() OVER (stretch ORDER BY "time" DESC),
    row_number() OVER (stretch ORDER BY value, "time"),
    row_number() OVER (stretch ORDER BY value DESC, "time")
)
