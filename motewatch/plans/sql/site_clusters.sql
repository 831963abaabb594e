WITH RECURSIVE sites AS (
    SELECT DISTINCT latitude, longitude FROM sensor_readings WHERE {{position_is_valid}}
), near AS MATERIALIZED (
    SELECT a AS site, b AS other FROM sites a JOIN sites b ON {{km_from_a_to_b}} <= 3
), cores AS (
    SELECT site FROM near GROUP BY site HAVING count(*) >= 4
), near_core AS MATERIALIZED (
    SELECT * FROM near WHERE other IN (SELECT site FROM cores)
), linked AS (
    SELECT * FROM near_core
    UNION
    SELECT linked.site, near_core.other FROM linked JOIN near_core ON linked.other = near_core.site
)
SELECT s.*,
    CASE WHEN s IN (SELECT site FROM cores) THEN 'core' WHEN least_core IS NULL THEN 'alone'
        ELSE 'border' END AS role,
    least_core.latitude AS cluster_latitude, least_core.longitude AS cluster_longitude
FROM sites s LEFT JOIN (SELECT site, min(other) AS least_core FROM linked GROUP BY site) ON site = s
