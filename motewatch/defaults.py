"""Default settings for the sensor network, used as default values for function parameters."""

from datetime import timedelta

# Metric names as they appear in the feed; matching is exact.
PM10 = "P1"
PM25 = "P2"
TEMPERATURE = "temperature"
HUMIDITY = "humidity"
DASHBOARD_METRICS = (PM10, PM25, TEMPERATURE, HUMIDITY)
CLIMATE_METRICS = (TEMPERATURE, HUMIDITY)

# PM2.5 strictly above this many micrograms per cubic metre raises an alert with this label.
ALERT_THRESHOLD = 150.0
ALERT_LABEL = "HIGH_PM25"

# Statistics window duration, and watermark delay relative to the latest event time.
WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)

# Micro-batch trigger intervals for the two live streams.
STATISTICS_TRIGGER = timedelta(seconds=30)
ALERTS_TRIGGER = timedelta(seconds=15)

# Topic names, catalog database name and maximum message size in bytes.
FEED_TOPIC = "iot-data"
DEVICE_TOPIC = "iot-sensor-data"
DATABASE = "iot"
MAX_MESSAGE_BYTES = 20 * 1024 * 1024

# Dashboard time range, row limits for its two lists, and colour thresholds.
DASHBOARD_RANGE = timedelta(hours=6)
RECENT_ANOMALIES = 100
TOP_COUNTRIES = 15
ORANGE_THRESHOLD = 1
RED_THRESHOLD = 50
