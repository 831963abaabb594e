"""Tests for the statistics and alert streams: watermarks, restarts, failures and live mode."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from motewatch import schemas
from motewatch.functions.times import Period
from motewatch.maintenance.rebuild import rebuild
from motewatch.operators.records import parse_message_readings
from motewatch.schemas import ANOMALIES, WINDOW_STATS
from motewatch.sinks.serving import FolderMirror
from motewatch.sinks.warehouse import Warehouse
from motewatch.sources.lookup import install_lookup
from motewatch.sources.topics import FolderTopic, StartPosition
from motewatch.streaming.application import Application
from motewatch.streaming.late_data import LateDataSplitter
from motewatch.streaming.runner import await_all
from tests import samples
from tests.comparing import assert_same_rows
from tests.restarts import run_with_batch_replay
from tests.samples import at, message, record

# One entry per restart: input readings as (minute, value) and the windows expected to close as
# (start minute, mean, sample count). The reading in the third step is behind the watermark, but
# its window is still open; the reading with value 999 arrives after its window has closed.
WATERMARK_STEPS = [
    ([(1, 10), (4.99, 20), (5, 40)], []),
    ([(14, 50)], []),
    ([(2, 30)], []),
    ([(15, 60)], [(0, 20.0, 3)]),
    ([(3, 999)], []),
    ([(60, 1)], [(5, 40.0, 1), (10, 50.0, 1), (15, 60.0, 1)]),
]


class FailingMirror(FolderMirror):
    def append(self, table, df, batch):
        raise ConnectionError("the mirror is down")


@pytest.fixture
def inbox(folder):
    return samples.FileStreamSource(folder, schemas.MESSAGE)


@pytest.fixture
def application(spark, folder, inbox):
    countries_df = samples.table(spark, samples.COUNTRIES, schemas.COUNTRY)
    return Application(
        FolderTopic(inbox.folder),
        install_lookup(countries_df, folder / "lookup"),
        Warehouse(folder / "warehouse"),
        FolderMirror(folder / "serving"),
        start=StartPosition.EARLIEST,
        live=False,
    )


def send_readings(inbox, readings, metric="P2"):
    inbox.add(
        message(record(1, minute, value, metric=metric)) for minute, value in readings
    )


def rebuild_application(application):
    rebuild(
        application.topic,
        application.lookup_path,
        application.warehouse,
        application.mirror,
    )


def get_row_counts(application, table):
    return (
        application.warehouse.table(table).read().count(),
        application.mirror.read(table).count(),
    )


def test_watermark_closes_windows_across_restarts(application, inbox):
    expected = []
    for readings, closed_windows in WATERMARK_STEPS:
        send_readings(inbox, readings)
        application.run()
        expected += [(at(start), mean, count) for start, mean, count in closed_windows]
        stats_df = application.warehouse.table(WINDOW_STATS).read()
        assert_same_rows(
            stats_df.select("window_start", "avg_val", "sample_count"), expected
        )

    assert_same_rows(application.mirror.read(WINDOW_STATS), stats_df)
    alerts_df = application.mirror.read(ANOMALIES).select(
        "event_time", "country_name", "value"
    )
    assert_same_rows(alerts_df, [(at(3), "Germany", 999.0)])


def test_splitter_captures_exactly_the_rows_dropped_by_watermark(folder, inbox):
    splitter = LateDataSplitter(folder)
    stream_df = parse_message_readings(inbox.stream)
    for readings, _ in WATERMARK_STEPS:
        send_readings(inbox, readings)
        run_with_batch_replay(lambda: splitter.start(stream_df), folder / "checkpoint")
    assert_same_rows(
        splitter.dropped.read().select("event_time", "value"), [(at(3), 999.0)]
    )
    on_time_windows = [(at(start), "DE", 1, 0) for start in (5, 10, 15, 60)]
    assert_same_rows(splitter.report(), [(at(0), "DE", 3, 1), *on_time_windows])


def test_replayed_first_batch_is_not_marked_late(folder, inbox):
    splitter = LateDataSplitter(folder)
    stream_df = parse_message_readings(inbox.stream)
    send_readings(inbox, [(0, 1), (60, 1)])
    run_with_batch_replay(lambda: splitter.start(stream_df), folder / "checkpoint")
    assert_same_rows(splitter.report(), [(at(0), "DE", 1, 0), (at(60), "DE", 1, 0)])


def test_max_clock_lead_prevents_future_timestamps_from_closing_windows(
    application, inbox
):
    guarded_app = replace(application, max_clock_lead=timedelta(minutes=20))
    for readings in ([(0, 1), (100_000, 1)], [(1, 1), (20, 1)]):
        send_readings(inbox, readings)
        await_all(guarded_app.start_statistics())
    stats_df = guarded_app.warehouse.table(WINDOW_STATS).read()
    assert_same_rows(stats_df.select("window_start", "sample_count"), [(at(0), 2)])


def test_null_metric_is_stored_but_not_mirrored(application, inbox):
    send_readings(inbox, [(0, 1)], metric=None)
    send_readings(inbox, [(0, 1), (60, 1)])
    application.run()
    assert get_row_counts(application, WINDOW_STATS) == (2, 1)


def test_both_streams_mirror_to_new_database(spark, application, inbox):
    jdbc_app = replace(application, mirror=samples.create_embedded_database(spark))
    send_readings(inbox, [(0, 200), (60, 1)])
    for _ in range(2):
        jdbc_app.run()
    assert (
        get_row_counts(jdbc_app, WINDOW_STATS)
        == get_row_counts(jdbc_app, ANOMALIES)
        == (1, 1)
    )


def test_recovers_from_failure_between_sinks_without_duplicates(
    application, inbox, folder
):
    send_readings(inbox, [(0, 200), (0, 200), (60, 1)])
    failing_app = replace(application, mirror=FailingMirror(folder))
    for start_query in (failing_app.start_statistics, failing_app.start_alerts):
        with pytest.raises(StreamingQueryException, match="the mirror is down"):
            await_all(start_query())
    assert get_row_counts(application, WINDOW_STATS) == (1, 0)
    assert get_row_counts(application, ANOMALIES) == (2, 0)

    application.run()
    assert get_row_counts(application, WINDOW_STATS) == (1, 1)
    assert get_row_counts(application, ANOMALIES) == (2, 2)


def test_batches_from_new_checkpoint_are_not_treated_as_retries(
    application, inbox, folder
):
    send_readings(inbox, [(0, 200)])
    await_all(application.start_alerts())
    new_checkpoint_warehouse = replace(
        application.warehouse, checkpoints=folder / "elsewhere"
    )
    await_all(replace(application, warehouse=new_checkpoint_warehouse).start_alerts())
    assert get_row_counts(application, ANOMALIES) == (2, 2)


def test_small_batch_writes_single_file(application, inbox):
    send_readings(inbox, [(minute, 1) for minute in range(0, 120, 5)])
    await_all(application.start_statistics())
    assert len(application.warehouse.table(WINDOW_STATS).read().inputFiles()) == 1


def test_empty_batch_writes_nothing(application, inbox):
    send_readings(inbox, [(0, 1)])
    application.run()
    assert not application.warehouse.table(ANOMALIES).folder.exists()
    assert not application.mirror.root.exists()


def test_live_stream_stays_active_and_processes_new_messages(application, inbox):
    live_app = replace(application, live=True, alerts_every=timedelta(milliseconds=100))
    query = live_app.start_alerts()
    try:
        for expected in (1, 2):
            send_readings(inbox, [(0, 200)])
            query.processAllAvailable()
            assert get_row_counts(live_app, ANOMALIES) == (expected, expected)
        assert query.isActive and query.name == "anomalies"
    finally:
        query.stop()


def test_live_application_stops_on_first_stream_failure(
    spark, application, inbox, folder
):
    send_readings(inbox, [(0, 200)])
    live_app = replace(application, live=True, mirror=FailingMirror(folder))
    start_time = time.monotonic()
    with pytest.raises(StreamingQueryException, match="the mirror is down"):
        live_app.run()
    assert time.monotonic() - start_time < live_app.statistics_every.total_seconds()
    assert spark.streams.active == []


def test_rebuild_overwrites_existing_data(application, inbox):
    send_readings(inbox, [(0, 200), (60, 1)])
    send_readings(inbox, [(0, 1)], metric=None)
    application.run()
    for _ in range(2):
        rebuild_application(application)
        assert get_row_counts(application, WINDOW_STATS) == (3, 2)
        assert get_row_counts(application, ANOMALIES) == (1, 1)


@pytest.mark.parametrize("mirror", ["folder", "database"])
def test_streams_resume_after_rebuild_without_gaps_or_duplicates(
    spark, application, inbox, mirror
):
    if mirror == "database":
        application = replace(
            application, mirror=samples.create_embedded_database(spark)
        )
    send_readings(inbox, [(0, 10), (115, 10), (120, 200), (120, 200)])
    rebuild_application(application)
    # The first reading is late because the rebuild already processed one that is two hours newer.
    send_readings(inbox, [(0, 30), (115, 30), (125, 300), (200, 1)])
    run_with_batch_replay(
        application.start_statistics, application.warehouse.checkpoint("windowed_stats")
    )
    alerts_query = replace(application, start=StartPosition.LATEST).start_alerts()
    await_all(alerts_query)

    expected = [
        (at(0), 10.0, 1),
        (at(115), 20.0, 2),
        (at(120), 200.0, 2),
        (at(125), 300.0, 1),
    ]
    stats_df = application.warehouse.table(WINDOW_STATS).read()
    assert_same_rows(
        stats_df.select("window_start", "avg_val", "sample_count"), expected
    )
    assert_same_rows(application.mirror.read(WINDOW_STATS), stats_df)
    assert get_row_counts(application, ANOMALIES) == (3, 3)
    assert sum(progress.numInputRows for progress in alerts_query.recentProgress) == 4


def test_max_clock_lead_keeps_windows_open_after_rebuild_with_future_timestamp(
    application, inbox
):
    guarded_app = replace(application, max_clock_lead=timedelta(minutes=20))
    send_readings(inbox, [(0, 1), (100_000, 1)])
    rebuild_application(guarded_app)
    send_readings(inbox, [(1, 1), (20, 1)])
    await_all(guarded_app.start_statistics())
    stats_df = guarded_app.mirror.read(WINDOW_STATS).select(
        "window_start", "sample_count"
    )
    assert_same_rows(stats_df, [(at(0), 2), (at(100_000), 1)])


def test_max_timestamp_does_not_break_period_reads(application, inbox):
    payload = record(1, 0, 5)
    inbox.add(
        map(
            message,
            [payload, payload.replace("2024-01-01 00:00:00", "9999-12-31 23:59:59")],
        )
    )
    rebuild_application(application)
    assert get_row_counts(application, WINDOW_STATS) == (2, 2)
    assert application.mirror.read(WINDOW_STATS, Period(at(0), at(60))).count() == 1
