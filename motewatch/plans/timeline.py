"""Default timestamps and periods for jobs that run against the archive."""

from motewatch.defaults import DASHBOARD_RANGE
from motewatch.functions.times import Period, utc

# Dashboard time range: the most recent hours of the stored results.
DASHBOARD_PERIOD = Period.ending(utc("2025-03-10 00:00"), DASHBOARD_RANGE)

# Date range covered by the archived readings.
REPORTING_PERIOD = Period(utc("2025-02-10 00:00"), utc("2025-02-14 23:59:59"))

# Statistics before this cutoff are retained at hourly granularity only.
HOURLY_COMPACTION_CUTOFF = utc("2025-03-07")

# Train/test split: models train on earlier readings and inspections and are tested on the rest.
READINGS_HELD_OUT_FROM = utc("2025-02-14")
INSPECTIONS_HELD_OUT_FROM = utc("2025-02-18")

# Inspections at or after this time are recent enough to use for calibration.
RECENTLY_INSPECTED_FROM = utc("2025-02-18")

# Cutoffs that split each table into batches for replay.
TOPIC_MIDPOINT_CUTOFFS = (utc("2025-03-10 02:00"),)
TOPIC_HOURLY_CUTOFFS = (
    utc("2025-03-10 01:00"),
    utc("2025-03-10 02:00"),
    utc("2025-03-10 03:00"),
)
READING_LOAD_CUTOFFS = (utc("2025-02-12"), utc("2025-02-14"))
ANOMALY_BATCH_CUTOFFS = (utc("2025-03-05"), utc("2025-03-09"))

# When a new consumer subscribes to the topic, and when it is temporarily stopped.
SUBSCRIBED_AT = utc("2025-03-10 01:00")
SUBSCRIBER_STOPPED_AT = utc("2025-03-10 03:00")

# When the catalog tables are dropped and re-registered during the warehouse load.
REDECLARED_AT = utc("2025-03-09")

# Boundary between the first and second batches of polls for a new site.
SECOND_POLLS_FROM = utc("2025-03-11 00:30")

# The maintenance run at MAINTENANCE_AT archives results older than RETENTION_CUTOFF.
RETENTION_CUTOFF = utc("2025-03-03")
MAINTENANCE_AT = utc("2025-03-09 18:00")
