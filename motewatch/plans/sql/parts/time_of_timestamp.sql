-- The column `timestamp` as a time, if writing that time gives the same text.
CASE WHEN strftime(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
    = "timestamp"
THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END
