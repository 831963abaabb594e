SELECT sensor_id, broker_time AS last_heard,
    lead(broker_time) OVER (PARTITION BY sensor_id ORDER BY broker_time) AS heard_again
FROM {{topic_sightings}}
QUALIFY coalesce(heard_again, max(broker_time) OVER ()) > broker_time + INTERVAL 30 MINUTE
