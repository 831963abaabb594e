-- The timed, finite PM2.5 readings at valid positions.
SELECT * FROM {{finite_readings}} WHERE metric = 'P2' AND located
