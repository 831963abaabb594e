WITH counted AS (
    SELECT 'iot_window_stats' AS table_name, count(*) AS row_count,
        ['window_start', 'window_end', 'country', 'country_name', 'region', 'metric',
            'avg_val', 'min_val', 'max_val', 'sample_count'] AS names,
        ['timestamp', 'timestamp', 'string', 'string', 'string', 'string',
            'double', 'double', 'double', 'bigint'] AS kinds,
        [count(window_start), count(window_end), count(country), count(country_name), count(region),
            count(metric), count(avg_val), count(min_val), count(max_val), count(sample_count)]
                AS filled
    FROM stored_window_stats
    UNION ALL
    SELECT 'iot_anomalies', count(*),
        ['sensor_id', 'event_time', 'country', 'country_name', 'region', 'sensor_type', 'metric',
            'value', 'alert'],
        ['bigint', 'timestamp', 'string', 'string', 'string', 'string', 'string',
            'double', 'string'],
        [count(sensor_id), count(event_time), count(country), count(country_name), count(region),
            count(sensor_type), count(metric), count(value), count(alert)]
    FROM stored_anomalies
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal,
    unnest(kinds) AS data_type, row_count, unnest(filled) AS filled_count
FROM counted
