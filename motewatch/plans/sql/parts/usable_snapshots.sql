-- The polls that were answered with a JSON array.
SELECT snapshot_id, fetched_at, json_extract(doc, '$[*]') AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_snapshots)
WHERE http_status < 400 AND json_type(doc) = 'ARRAY'
