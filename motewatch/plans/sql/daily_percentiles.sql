SELECT day, country, metric, n AS sample_count,
    sorted[ceil(50 * n / 100)::BIGINT] AS p50,
    sorted[ceil(90 * n / 100)::BIGINT] AS p90,
    sorted[ceil(98 * n / 100)::BIGINT] AS p98
FROM (
    SELECT day, country, metric, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM {{finite_readings}}
    GROUP BY ALL
)
