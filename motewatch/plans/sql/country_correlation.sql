WITH hourly AS (
    SELECT country, epoch(hour_start)::BIGINT // 3600 AS h, avg(value) AS mean
    FROM {{finite_readings}}
    WHERE metric = 'P2' AND country IS NOT NULL
    GROUP BY ALL
)
SELECT a.country AS leader, b.country AS follower, lag_hours, count(*) AS "hours",
    CASE WHEN stddev_pop(a.mean) >= 1e-9 AND stddev_pop(b.mean) >= 1e-9
        THEN corr(a.mean, b.mean)
    END AS correlation
FROM (SELECT *, unnest([0, 3, 6]) AS lag_hours FROM hourly) a
JOIN hourly b ON b.h = a.h + lag_hours AND a.country <> b.country
GROUP BY 1, 2, 3
HAVING count(*) >= 24
