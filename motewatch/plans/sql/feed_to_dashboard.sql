-- The published messages stand in for the topic in the included statements.
WITH topic_messages AS (
    SELECT encode(payload) AS msg_value, NULL AS broker_time, 0 AS msg_partition, 0 AS msg_offset
    FROM {{snapshot_publish}}
),
layers AS (
    SELECT doc->>'$.location.country' AS country, 1 AS messages, 0 AS anomalies, 0 AS samples
    FROM {{message_documents}}
    UNION ALL
    SELECT country, 0, 1, 0 FROM {{anomaly_rows}}
    UNION ALL
    SELECT country, 0, 0, sample_count FROM {{stream_window_stats}} WHERE metric IS NOT NULL
)
SELECT country, country_name, region, sum(messages)::BIGINT AS messages,
    sum(anomalies)::BIGINT AS anomalies, sum(samples)::BIGINT AS samples
FROM layers LEFT JOIN countries ON country = country_code
GROUP BY ALL
