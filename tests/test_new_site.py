"""Feed-to-dashboard test for a new site. All polls, including the invalid ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from motewatch.analytics.dashboard import panels
from motewatch.defaults import DASHBOARD_RANGE
from motewatch.functions.times import Period
from motewatch.maintenance.installation import EphemeralCatalogWarning
from motewatch.plans import application
from motewatch.schemas import ANOMALIES, WINDOW_STATS
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.serving import FolderMirror
from motewatch.sources.archive import TABLE_SCHEMAS
from tests.comparing import assert_same_rows
from tests.samples import COUNTRIES, make_arrow_table, at, record

THIRD_DAY = 2 * 24 * 60
LAST_POLL = THIRD_DAY + 60
RECORDS = [
    record(1, 0, 200),
    record(2, THIRD_DAY - 30, 300),
    record(3, THIRD_DAY + 10, 400).replace('"DE"', "null"),
    record(4, LAST_POLL, 1),
]
POLLS = [
    (0, at(0), 200, f"[{RECORDS[0]}]"),
    *2 * [(1, at(LAST_POLL), 200, f"[{','.join(RECORDS[1:])}]")],
    (2, at(5), None, None),
    (3, at(10), 200, "[]"),
    (4, None, 200, f"[{RECORDS[0]}]"),
]


@pytest.mark.parametrize("second_load_from", [THIRD_DAY, LAST_POLL + 1])
def test_panels_share_single_partition_pruned_read(
    spark, folder, monkeypatch, second_load_from
):
    reads = []

    def spy_on_panels(statistics, anomalies, period):
        day_partitions = {path.split("day=")[1][:10] for path in anomalies.inputFiles()}
        reads.append((statistics.inputFiles(), statistics.count(), day_partitions))
        return panels(statistics, anomalies, period)

    monkeypatch.setattr(application, "panels", spy_on_panels)
    for name, rows in {"feed_snapshots": POLLS, "countries": COUNTRIES}.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            (folder / f"{name}.parquet").path,
        )
    site_dir = folder / "site"
    with pytest.warns(EphemeralCatalogWarning):
        counts_df = application.feed_to_dashboard(
            spark, folder.path, site_dir.path, at(second_load_from)
        )

    assert_same_rows(
        counts_df, [("DE", "Germany", "Europe", 5, 3, 3), (None, None, None, 2, 2, 2)]
    )
    mirror = FolderMirror(site_dir / "serving")
    dashboard_period = Period.ending(at(LAST_POLL), DASHBOARD_RANGE)
    assert_same_rows(
        spark.read.parquet(GenerationStore(site_dir / "dashboard").current().path),
        panels(mirror.read(WINDOW_STATS), mirror.read(ANOMALIES), dashboard_period),
    )
    assert reads == [([], 2, {"2024-01-02", "2024-01-03"})]
