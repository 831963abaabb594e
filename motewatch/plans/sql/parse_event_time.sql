SELECT id, "timestamp", {{time_of_timestamp}} AS event_time FROM sensor_records
