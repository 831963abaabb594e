WITH judged AS (
    SELECT snapshot_id, id IS NULL OR stamp IS NULL AS keyless,
        row_number() OVER (PARTITION BY id, stamp ORDER BY fetched_at, snapshot_id) AS sighting
    FROM (
        SELECT *, element->>'$.id' AS id, element->>'$.timestamp' AS stamp
        FROM {{snapshot_elements}}
    )
)
SELECT snapshot_id, count(sighting) AS records, count(*) FILTER (keyless) AS unkeyed,
    count(*) FILTER (NOT keyless AND sighting = 1) AS new_records,
    count(*) FILTER (NOT keyless AND sighting > 1) AS repeated
FROM (SELECT snapshot_id FROM {{usable_snapshots}}) LEFT JOIN judged USING (snapshot_id)
GROUP BY ALL
