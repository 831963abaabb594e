"""Idempotency and integrity tests for merging, compaction, restatement and reconciliation."""

import math

import pytest

from motewatch import schemas
from motewatch.maintenance.checks import IntegrityError
from motewatch.maintenance.consistency import repair_mirror, write_restated
from motewatch.maintenance.readings import LatestReadings
from motewatch.maintenance.statistics import MergedStatistics, write_compacted
from motewatch.schemas import ANOMALIES, WINDOW_STATS
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.serving import FolderMirror
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import at, make_reading


def statistics(spark, *rows):
    """Build a window stats DataFrame from (start minute, country, mean, sample count) tuples."""
    data = [
        (at(m), at(m + 5), country, None, None, "P2", v, v, v, n)
        for m, country, v, n in rows
    ]
    return samples.table(spark, data, WINDOW_STATS.schema)


def anomalies(spark, *rows):
    """Build an anomalies DataFrame from (country code, stored country name, value) tuples."""
    data = [
        (None, at(0), code, name, None, None, "P2", v, "HIGH_PM25")
        for code, name, v in rows
    ]
    return samples.table(spark, data, ANOMALIES.schema)


def test_late_readings_are_upserted_into_window_stats_exactly_once(spark, folder):
    merged_stats = MergedStatistics(folder)
    history_df = statistics(
        spark, *[(0, None, 10.0, 3)] * 2, (0, None, 20.0, 1), (5, "DE", math.nan, 1)
    )
    late_df = samples.readings(
        spark, [make_reading(1, 50.0, country=None), make_reading(10, 7.0)]
    )
    for _ in range(2):
        merged_stats.import_history(history_df, "history")
        merged_stats.merge(late_df, "late")
    assert_same_rows(
        merged_stats.table.read(),
        [
            (at(0), None, "P2", 20.0, 10.0, 50.0, 5, "updated"),
            (at(5), "DE", "P2", math.nan, math.nan, math.nan, 1, "kept"),
            (at(10), "DE", "P2", 7.0, 7.0, 7.0, 1, "inserted"),
        ],
    )


def test_upsert_keeps_latest_received_record_when_loaded_out_of_order(spark, folder):
    latest_readings = LatestReadings(folder)
    batches = {
        "newer": [
            make_reading(0, 1.0, record_id=-5, received_at=at(9), sensor_id=None),
            make_reading(0, 1.0, record_id=-5, received_at=at(9), sensor_id=-3),
            make_reading(0, math.nan, record_id=-5, received_at=at(99)),
        ],
        "older": [
            make_reading(0, 8.0, record_id=-5),
            make_reading(0, 2.0, record_id=2**62),
            make_reading(0, 1.0),
        ],
    }
    for batch_name in ("newer", "older", "newer"):
        latest_readings.load(samples.readings(spark, batches[batch_name]), batch_name)
    assert_same_rows(
        latest_readings.read(),
        [(-5, "P2", -3, at(0), at(9), 1.0, 3), (2**62, "P2", 1, at(0), at(0), 2.0, 1)],
    )
    assert latest_readings.unusable.read().count() == 2


def test_compaction_is_idempotent_and_partitions_by_day(spark, folder):
    stats_df = statistics(
        spark, *[(-60, "DE", 1.0, 1)] * 2, (-5, "DE", 5.0, 3), (0, "DE", 2.0, 1)
    )
    compacted_df = write_compacted(stats_df, at(0), folder / "once")
    expected = [
        (at(-60), at(0), "DE", "P2", 4.0, 1.0, 5.0, 4),
        (at(0), at(5), "DE", "P2", 2.0, 2.0, 2.0, 1),
    ]
    assert_same_rows(compacted_df, expected)
    assert_same_rows(write_compacted(compacted_df, at(0), folder / "twice"), expected)
    partition_dir = GenerationStore(folder / "once").current() / "day=2024-01-01"
    assert_same_rows(spark.read.parquet(partition_dir.path), expected[1:])


def test_restatement_is_idempotent(spark, folder):
    countries_df = samples.table(spark, samples.COUNTRIES, schemas.COUNTRY)
    anomalies_df = anomalies(
        spark, ("DE", "Germany", 1.0), ("de", "Germany", 2.0), (None, None, 3.0)
    )
    restated_df = write_restated(anomalies_df, countries_df, folder)
    expected = [(1.0, "Europe", True), (2.0, None, True), (3.0, None, False)]
    assert_same_rows(restated_df.select("value", "region", "changed"), expected)
    rerun_df = write_restated(restated_df.drop("changed"), countries_df, folder)
    assert rerun_df.filter("changed").isEmpty()


def test_restatement_fails_without_publishing_on_duplicate_lookup_keys(spark, folder):
    duplicated_lookup_df = samples.table(spark, samples.COUNTRIES * 2, schemas.COUNTRY)
    with pytest.raises(IntegrityError):
        write_restated(
            anomalies(spark, ("DE", None, 1.0)),
            duplicated_lookup_df,
            folder / "restated",
        )
    assert GenerationStore(folder / "restated").all() == []


def test_mirror_repair_is_idempotent(spark, folder):
    matching = (None, None, math.nan)
    missing = ("DE", None, math.nan)
    extra = ("FR", None, 1.0)
    stored_df = anomalies(spark, matching, *[missing] * 3)
    mirror = FolderMirror(folder)
    mirror.replace(ANOMALIES, anomalies(spark, matching, missing, extra))
    diff_df = repair_mirror(mirror, ANOMALIES, stored_df)
    assert_same_rows(
        diff_df.select("country", "stored_copies", "served_copies", "action"),
        [("DE", 3, 1, "insert"), ("FR", 0, 1, "delete")],
    )
    assert_same_rows(mirror.read(ANOMALIES), stored_df)
    assert repair_mirror(mirror, ANOMALIES, stored_df).isEmpty()
