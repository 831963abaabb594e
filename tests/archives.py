"""Archive variants that jobs must handle: empty, dirty, or with timestamps from a reset clock."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from motewatch.functions.times import utc
from motewatch.sources.archive import TABLE_SCHEMAS
from tests import samples

# Non-nullable columns of each table.
_NON_NULL_COLUMNS = {
    "countries": {"country_code", "country_name", "region"},
    "device_requests": {"request_id", "received_at"},
    "feed_snapshots": {"snapshot_id", "fetched_at"},
    "sensor_inspections": {"inspection_id", "sensor_id", "inspected_at"},
    "sensor_readings": {"received_at"},
    "sensor_records": set(),
    "served_anomalies": {"event_time"},
    "stored_anomalies": {"event_time", "metric", "value", "alert"},
    "stored_window_stats": {
        "window_start",
        "window_end",
        "avg_val",
        "min_val",
        "max_val",
        "sample_count",
    },
    "topic_messages": {"topic", "msg_partition", "msg_offset", "broker_time"},
}
_TABLES_WITHOUT_KEY = {
    "sensor_readings",
    "sensor_records",
    "served_anomalies",
    "stored_anomalies",
    "stored_window_stats",
}
_SKEW_COLUMNS = {
    "sensor_readings": ("sensor_id", "country", "latitude", "longitude"),
    "sensor_records": ("sensor",),
    "stored_anomalies": ("country",),
    "topic_messages": ("msg_key",),
}


def write_empty_archive(source: Path, target: Path) -> Path:
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return target


def write_reset_clock_archive(source: Path, target: Path) -> Path:
    """Copy the archive, adding synthetic readings timestamped just before the Unix epoch."""
    minutes = (utc("1969-12-31 23:00") - samples.START).total_seconds() / 60
    records = [
        samples.record(1, minutes, 200, metric=metric) for metric in ("P2", "humidity")
    ]
    extra_rows = {
        "topic_messages": [
            samples.message(text, -n) for n, text in enumerate(records, start=1)
        ],
        "sensor_readings": [samples.make_reading(minutes, 200.0)],
        "stored_anomalies": [samples.make_reading(minutes, 200.0, alert="HIGH_PM25")],
    }
    for name in TABLE_SCHEMAS:
        original = pq.read_table(source / f"{name}.parquet")
        extra = pa.Table.from_pylist(extra_rows.get(name, []), original.schema)
        pq.write_table(pa.concat_tables([original, extra]), target / f"{name}.parquet")
    return target


def write_dirty_archive(source: Path, target: Path) -> Path:
    """Copy the archive with shuffled rows, nulls, duplicates, and a hot key on a third of rows."""
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        original = pq.read_table(source / f"{name}.parquet")
        rows = original.to_pylist()
        hot_key = {column: rows[0][column] for column in _SKEW_COLUMNS.get(name, ())}
        nullable = [
            column
            for column in original.column_names
            if column not in _NON_NULL_COLUMNS[name]
        ]
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key)
            row.update({column: None for column in nullable if rng.random() < 0.03})
        if name in _TABLES_WITHOUT_KEY:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, original.schema)
        pq.write_table(dirty_table, target / f"{name}.parquet", row_group_size=200)
    return target
