"""Tests for the streaming monitors, using multiple batches with a query restart before each."""

import math
import random
from collections import Counter

from motewatch import schemas
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.session import overridden
from motewatch.streaming import upserts, windows
from motewatch.streaming.cooldown import Notifier
from motewatch.streaming.deduplication import Deduplicator
from motewatch.streaming.floods import HeavyHitterMonitor
from motewatch.streaming.quarantine import Quarantine
from motewatch.streaming.runner import await_all, drain_to_parquet
from motewatch.streaming.silence import InactivityMonitor
from tests.comparing import assert_same_rows
from tests.restarts import run_with_batch_replay
from tests.samples import FileStreamSource, at, message, make_reading, record


def test_routes_each_message_to_exactly_one_output(folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    quarantine = Quarantine(folder)
    for start_offset in (0, 2):
        # The second message is deliberately not UTF-8.
        source.add(
            [
                message(record(1, 0, 5), start_offset),
                message(b"\xff", start_offset + 1, msg_key=b"\xfe"),
            ]
        )
        run_with_batch_replay(
            lambda: quarantine.start(source.stream), folder / "checkpoint"
        )
    assert_same_rows(quarantine.passed().select("msg_offset"), [(0,), (2,)])
    assert_same_rows(
        quarantine.quarantined().select("msg_offset", "msg_key", "msg_value", "reason"),
        [(offset, b"\xfe", b"\xff", "malformed") for offset in (1, 3)],
    )


def test_deduplication_keeps_first_message_per_key(folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    deduplicator = Deduplicator(folder)
    recent_key = b"1|2024-01-01 00:00:00"
    old_key = b"2|2000-01-01 00:00:00"
    binary_key = b"\xff"
    batches = [
        [
            (recent_key, 2),
            (recent_key, 1),
            (recent_key, 1),
            (old_key, 1),
            (binary_key, 1),
            (None, 1),
            (None, 1),
        ],
        [
            (recent_key, 9000),
            (old_key, 9000),
            (binary_key, 9000),
            (b"\xfe", 9000),
            (None, 9000),
        ],
    ]
    for start_offset, batch in zip((0, 10), batches):
        source.add(
            message(str(offset), offset, minute, msg_key=key)
            for offset, (key, minute) in enumerate(batch, start_offset)
        )
        run_with_batch_replay(
            lambda: deduplicator.start(source.stream), folder / "checkpoint"
        )
    assert_same_rows(
        deduplicator.passed.read().select("msg_offset", "msg_value"),
        [(offset, str(offset).encode()) for offset in (1, 3, 4, 5, 6, 13, 14)],
    )


def test_deduplicates_batch_in_single_job(spark, folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    tracker = spark.sparkContext.statusTracker()
    source.add(
        message("x", offset, msg_key=key)
        for offset, key in enumerate([b"a", b"a", None])
    )
    query = Deduplicator(folder).start(source.stream)
    await_all(query)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(query.runId)
    assert [len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids] == [3]


def test_removes_exact_duplicates_unless_key_is_null(folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    deduplicator = Deduplicator(folder)
    null_metadata = {"broker_time": None, "msg_partition": None}
    first_batch = [
        message("keyless", 0),
        message("unplaced", None, **null_metadata),
        message("timed", 1, msg_key=b"a"),
        message("untimed", 2, msg_key=b"a", **null_metadata),
        message(None, 3, msg_key=b""),
    ]
    second_batch = [
        message("earlier", 4, -60, msg_key=b""),
        message("new", 5, msg_key=b"b"),
    ]
    for batch in (3 * first_batch, [], 2 * second_batch):
        source.add(batch)
        run_with_batch_replay(
            lambda: deduplicator.start(source.stream), folder / "checkpoint"
        )
    expected_keyed = [(2, b"a", b"untimed"), (3, b"", None), (5, b"b", b"new")]
    assert_same_rows(
        deduplicator.passed.read().select("msg_offset", "msg_key", "msg_value"),
        expected_keyed + 3 * [(0, None, b"keyless"), (None, None, b"unplaced")],
    )


def test_cooldown_persists_across_restarts_midnight_and_clock_skew(folder):
    source = FileStreamSource(folder, schemas.ARCHIVED_READING)
    notifier = Notifier(folder)
    far_future_minute = 6_000_000
    batches = [
        [
            (-100, 151.0),
            (-100, 170.0),
            (-41, 500.0),
            (-40, 160.0),
            (far_future_minute, 200.0),
        ],
        [(19, 300.0), (20, 150.0), (21, math.inf), (25, 180.0), (84, 190.0)],
        [(85, 200.0), (-130, 210.0)],
    ]
    for batch in batches:
        source.add(make_reading(*point) for point in batch)
        run_with_batch_replay(
            lambda: notifier.start(source.stream), folder / "checkpoint"
        )
    expected = [
        (-100, 170.0),
        (-40, 160.0),
        (25, 180.0),
        (85, 200.0),
        (far_future_minute, 200.0),
    ]
    assert_same_rows(
        notifier.notifications.read(), [(1, at(t), value) for t, value in expected]
    )


def test_cooldown_persists_across_arrow_batches(spark, folder):
    source = FileStreamSource(folder, schemas.ARCHIVED_READING)
    notifier = Notifier(folder)
    minutes = sorted(random.Random(4).sample(range(9 * 24 * 60), 500))
    source.add(make_reading(minute, 200.0) for minute in reversed(minutes))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        await_all(notifier.start(source.stream))

    expected = minutes[:1]
    for minute in minutes:
        if minute >= expected[-1] + 60:
            expected.append(minute)
    assert_same_rows(
        notifier.notifications.read(), [(1, at(minute), 200.0) for minute in expected]
    )


def test_detects_inactivity_before_sensor_resumes(folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    monitor = InactivityMonitor(folder)

    def process_batch(*events):
        source.add(
            message(record(1, 0, 1, sensor), minutes=minute)
            for sensor, minute in events
        )
        run_with_batch_replay(
            lambda: monitor.start(source.stream), folder / "checkpoint"
        )
        return monitor.silences()

    assert_same_rows(process_batch((1, 0), (2, 0), (2, 30)), [])
    assert_same_rows(process_batch((3, 30), (2, 31)), [(1, at(0), None)])
    assert_same_rows(
        process_batch((1, 50), (2, 61), (2, 100)),
        [
            (1, at(0), at(50)),
            (1, at(50), None),
            (2, at(61), at(100)),
            (3, at(30), None),
        ],
    )


def test_detects_heavy_hitters_with_far_more_sensors_than_counters(folder):
    source = FileStreamSource(folder, schemas.MESSAGE)
    monitor = HeavyHitterMonitor(folder)
    sensors = [*range(100, 30_000), *[1] * 9_000, *[2] * 400, *[3] * 190]
    random.Random(1).shuffle(sensors)
    state_sizes = []
    for batch in (sensors[::2], sensors[1::2]):
        source.add(message(f'{{"sensor": {{"id": {sensor}}}}}') for sensor in batch)
        query = monitor.start(source.stream)
        await_all(query)
        state_sizes.append(query.lastProgress.stateOperators[0].numRowsTotal)

    report = monitor.report().collect()
    exact_counts = Counter(sensors)
    assert state_sizes == [1, 1]
    assert {row.sensor_id for row in report} == {1, 2}
    for row in report:
        assert row.total == len(sensors)
        assert (
            0
            <= row.messages - exact_counts[row.sensor_id]
            <= 3 / monitor.counters * row.total
        )


def test_upsert_does_not_overwrite_newer_record(folder):
    source = FileStreamSource(folder, schemas.RECORD)
    registry = upserts.upsert_sensor_registry(source.stream, folder / "table")
    for record_id, minute, country in [(5, 10, None), (4, 10, "FR"), (9, 0, "US")]:
        timestamp = f"{at(minute):%Y-%m-%d %H:%M:%S}"
        source.add(
            [
                (
                    record_id,
                    timestamp,
                    {"country": country, "latitude": "1"},
                    {"id": 7},
                    None,
                )
            ]
        )
        run_with_batch_replay(
            lambda: registry.start(folder / "checkpoint"), folder / "checkpoint"
        )
    assert_same_rows(
        registry.table.read(), [(7, at(0), at(10), 3, 5, None, "1", None, None)]
    )


def test_live_statistics_include_open_windows_and_late_data(folder):
    source = FileStreamSource(folder, schemas.ARCHIVED_READING)
    stats_upsert = upserts.upsert_live_statistics(source.stream, folder / "table")
    latest_window = (at(9000), "DE", "P2", 5.0, 5.0, 5.0, 1)
    steps = [
        ([(0, 10.0), (1, 20.0), (9000, 5.0)], (15.0, 10.0, 20.0, 2)),
        ([(2, 60.0), (2, math.nan)], (30.0, 10.0, 60.0, 3)),
    ]
    for points, expected in steps:
        source.add(make_reading(*point) for point in points)
        run_with_batch_replay(
            lambda: stats_upsert.start(folder / "checkpoint"), folder / "checkpoint"
        )
        assert_same_rows(
            stats_upsert.table.read(), [(at(0), "DE", "P2", *expected), latest_window]
        )


def test_late_arriving_humidity_updates_fog_alert(folder):
    source = FileStreamSource(folder, schemas.ARCHIVED_READING)
    fog_upsert = upserts.upsert_window_aggregates(
        windows.fog_alerts(source.stream), SITE_COLUMNS, folder / "table"
    )
    steps = [
        (
            [make_reading(1, 200.0), make_reading(2, 101.0, metric="humidity")],
            (1, 200.0, None, None),
        ),
        (
            [make_reading(3, 90.0, metric="humidity", sensor_id=2)],
            (1, 200.0, 90.0, True),
        ),
    ]
    for rows, expected in steps:
        source.add(rows)
        await_all(fog_upsert.start(folder / "checkpoint"))
        assert_same_rows(fog_upsert.table.read(), [(48.0, 11.0, at(0), *expected)])


def test_incident_spans_exact_session_gap_and_restart(spark, folder):
    source = FileStreamSource(folder, schemas.ANOMALIES.schema)
    for minutes in ([0, 15], [30, 45.5, 70.5]):
        source.add(
            {"event_time": at(minute), "value": 200.0 + minute} for minute in minutes
        )
        with overridden(spark, windows.LOCAL_SESSION_MERGE_CONF):
            closed_incidents_df = drain_to_parquet(
                windows.sessionize_incidents(source.stream),
                folder / "out",
                folder / "state",
            )
    assert_same_rows(
        closed_incidents_df,
        [(None, at(0), at(30), 3, 230.0), (None, at(45.5), at(45.5), 1, 245.5)],
    )


def test_rows_from_lagging_source_are_not_dropped_as_late(folder):
    feed_source = FileStreamSource(folder, schemas.MESSAGE)
    device_source = FileStreamSource(folder, schemas.DEVICE_REQUEST)
    climate_df = windows.combined_climate(feed_source.stream, device_source.stream)
    climate_upsert = upserts.upsert_window_aggregates(
        climate_df, ["metric"], folder / "table"
    )
    feed_source.add(
        message(record(1, minute, 10, metric="humidity")) for minute in (0, 120)
    )
    for minute in (1, 2):
        device_source.add([(minute, at(minute), '{"humidity": 40}')])
        await_all(climate_upsert.start(folder / "checkpoint"))
    expected = [(at(0), "humidity", 1, 2, 30.0), (at(120), "humidity", 1, 0, 10.0)]
    assert_same_rows(climate_upsert.table.read(), expected)
