-- The timed, finite PM2.5 readings of known sensors.
SELECT * FROM {{finite_readings}} WHERE metric = 'P2' AND sensor_id IS NOT NULL
