-- Every element of every usable snapshot.
SELECT snapshot_id, fetched_at, unnest(elements) AS element,
    (generate_subscripts(elements, 1) - 1)::INTEGER AS record_index
FROM {{usable_snapshots}}
