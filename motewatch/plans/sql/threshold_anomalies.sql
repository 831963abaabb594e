SELECT *, 'HIGH_PM25' AS alert FROM sensor_readings
WHERE metric = 'P2' AND (value > 150 OR isnan(value))
