"""Tests for retries, failure recovery and replacement in tables, mirrors and the warehouse."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, raise_error

from motewatch.folders import Folder, cut_lineage, get_output_folder, get_shared_folder
from motewatch.functions.times import Period
from motewatch.maintenance.retention import RetentionManager
from motewatch.schemas import ANOMALIES, WINDOW_STATS
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.parquet import AppendTable, UpsertTable, make_upsert_resolver
from motewatch.sinks.serving import FolderMirror, reload_mirror
from motewatch.sinks.warehouse import WarehouseGeneration, Warehouse
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import at, create_embedded_database

DAY_MINUTES = 24 * 60


def anomalies(spark, *minutes):
    timestamps = [None if minute is None else at(minute) for minute in minutes]
    rows = [
        (7, ts, "DE", None, "", "Größe 2", "P2", 151.5, "HIGH_PM25")
        for ts in timestamps
    ]
    return samples.table(spark, rows, ANOMALIES.schema)


def list_data_files(folder):
    return {
        path
        for path in Path(folder.path).rglob("*.parquet")
        if "_batches" not in path.parts
    }


@contextmanager
def failing_to_move(name, monkeypatch):
    original_move = Folder.move_to

    def move_or_fail(source, target):
        if source.name == name:
            raise OSError("disk gone")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield


class TestAppendTable:
    @pytest.fixture
    def table(self, folder):
        return AppendTable(folder / "table", ANOMALIES.schema, "event_time")

    def test_is_initially_empty(self, table):
        assert table.read().collect() == table.read_last_day().collect() == []

    def test_append_is_idempotent_per_batch(self, spark, table):
        for batch_id in ("a", "a", "b"):
            table.append(anomalies(spark, 0, 0, None), batch_id)
        assert_same_rows(table.read(), anomalies(spark, *[0, 0, None] * 2))

    def test_retry_completes_interrupted_append(self, spark, table, monkeypatch):
        df = anomalies(spark, 0, DAY_MINUTES)
        with failing_to_move("day=2024-01-02", monkeypatch):
            table.append(df, "a")
        table.append(df, "a")
        assert_same_rows(table.read(), df)

    def test_failed_write_commits_no_rows(self, spark, table):
        df = anomalies(spark, 0)
        with pytest.raises(Exception, match="task failed"):
            table.append(
                df.withColumn("alert", raise_error("task failed").cast("string")), "a"
            )
        assert table.read().collect() == []
        table.append(df, "a")
        assert_same_rows(table.read(), df)

    def test_reads_prune_day_partitions(self, spark, table):
        table.append(
            anomalies(spark, None, *[day * DAY_MINUTES for day in range(5)]), "a"
        )
        period_df = table.read(Period(at(DAY_MINUTES), at(2 * DAY_MINUTES)))
        assert period_df.count() == len(period_df.inputFiles()) == 2
        assert (
            table.read_days([date(2024, 1, 1), date.max, None], margin=1).count() == 3
        )
        assert_same_rows(table.read_last_day(), anomalies(spark, 4 * DAY_MINUTES))

    def test_interrupted_compaction_preserves_rows_and_batch_ids(
        self, spark, table, monkeypatch
    ):
        df = anomalies(spark, 0, DAY_MINUTES)
        for batch_id in "ab":
            table.append(df, batch_id)
        with failing_to_move("day=2024-01-02", monkeypatch):
            table.compact()
        table.append(df, "b")
        assert_same_rows(table.read(), df.union(df))
        assert len(table.read().inputFiles()) == 2 and len(table.superseded()) == 1


class TestUpsertTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: samples.table(spark, pairs, "key int, text string")

    @pytest.fixture
    def table(self, folder, rows):
        return UpsertTable(folder, rows().schema, make_upsert_resolver("key"))

    def test_merge_upserts_by_key_and_is_idempotent(self, table, rows, folder):
        table.merge(rows((1, "a"), (2, "b"), (11, "c"), (None, "d")), "load-1")
        files_before = list_data_files(folder)
        table.merge(rows((2, "B"), (None, "D"), (21, "e")), "load-2")
        table.merge(rows((2, "stale")), "load-1")
        table.merge(rows(), "load-3")

        assert_same_rows(
            table.read(), [(1, "a"), (2, "B"), (11, "c"), (None, "D"), (21, "e")]
        )
        assert files_before < list_data_files(folder)

    def test_merge_can_be_retried_after_failure_before_commit(
        self, table, rows, monkeypatch
    ):
        table.merge(rows((1, "a")), "load-1")
        with failing_to_move((table.folder / "head").children()[0].name, monkeypatch):
            table.merge(rows((1, "A")), "load-2")
        assert_same_rows(table.read(), [(1, "a")])
        table.merge(rows((1, "A")), "load-2")
        assert_same_rows(table.read(), [(1, "A")])

    def test_small_merges_have_bounded_write_amplification_and_file_count(
        self, spark, table
    ):
        def merge_key_range(start, end):
            keys = spark.range(start, end, numPartitions=1).select(
                col("id").cast("int")
            )
            table.merge(
                keys.toDF("key").withColumn("text", md5(F.hex("key"))), f"from-{start}"
            )

        merge_key_range(0, 20_000)
        for start in range(1, 1_200, 100):
            merge_key_range(start, start + 100)
        written_count = spark.read.parquet(f"{table.folder.path}/runs/*").count()
        assert table.read().count() == 20_000 and written_count - 20_000 <= 3 * 1_200
        assert len(table.read().inputFiles()) <= 7 and table.superseded()

    def test_failed_write_can_be_retried(self, table, rows):
        failing_df = rows((1, "a")).withColumn(
            "text", raise_error("task failed").cast("string")
        )
        with pytest.raises(Exception, match="task failed"):
            table.merge(failing_df, "load-1")
        table.merge(rows((1, "a")), "load-1")
        assert_same_rows(table.read(), [(1, "a")])


class TestMirrors:
    @pytest.fixture(params=["folder", "database"])
    def mirror(self, request, spark, folder):
        return (
            FolderMirror(folder / "mirror")
            if request.param == "folder"
            else create_embedded_database(spark)
        )

    def test_is_initially_empty(self, mirror):
        assert (
            mirror.read(WINDOW_STATS).schema.simpleString()
            == WINDOW_STATS.schema.simpleString()
        )
        assert mirror.read(WINDOW_STATS).collect() == []

    def test_append_skips_retried_batches_and_invalid_rows(self, spark, mirror):
        for batch_id in ("a", "b", "a"):
            mirror.append(ANOMALIES, anomalies(spark, 0, 0, None, 90), batch_id)
        assert_same_rows(mirror.read(ANOMALIES), anomalies(spark, *[0, 0, 90] * 2))

    def test_period_bounds_are_inclusive(self, spark, mirror):
        mirror.append(ANOMALIES, anomalies(spark, 0, 10, 15, 20, 30), "a")
        assert_same_rows(
            mirror.read(ANOMALIES, Period(at(10), at(20))), anomalies(spark, 10, 15, 20)
        )

    def test_revise_overwrites_only_target_period(self, spark, mirror):
        mirror.append(ANOMALIES, anomalies(spark, 0, 10, 20, 30), "a")
        for _ in range(2):
            mirror.revise(ANOMALIES, Period(at(10), at(20)), anomalies(spark, 15), "b")
        assert_same_rows(mirror.read(ANOMALIES), anomalies(spark, 0, 15, 30))

    def test_reload_overwrites_table_and_rejected_rows(self, spark, mirror, folder):
        reload_mirror(
            mirror, ANOMALIES, anomalies(spark, 0, None, None), folder / "rejects"
        )
        rejected_df = reload_mirror(
            mirror, ANOMALIES, anomalies(spark, 5, None), folder / "rejects"
        )
        assert_same_rows(mirror.read(ANOMALIES), anomalies(spark, 5))
        assert_same_rows(rejected_df, anomalies(spark, None))

    def test_first_appends_to_two_tables_can_run_concurrently(self, spark, mirror):
        tables = [ANOMALIES, replace(ANOMALIES, name="other")]
        df = anomalies(spark, 0)
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda table: mirror.append(table, df, "a"), tables))
        assert [mirror.read(table).count() for table in tables] == [1, 1]

    def test_jdbc_driver_class_is_configurable(self, spark):
        jdbc_properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
        mirror = replace(create_embedded_database(spark), properties=jdbc_properties)
        mirror.append(ANOMALIES, anomalies(spark, 0), "a")
        assert_same_rows(mirror.read(ANOMALIES), anomalies(spark, 0))

    def test_staging_is_retried_after_duplicate_write(self, spark, monkeypatch):
        mirror = create_embedded_database(spark)
        df = anomalies(spark, 0, 1)
        write = DataFrameWriter.jdbc

        def duplicate_first_write(*args):
            monkeypatch.undo()
            write(*args)
            write(*args)

        monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
        mirror.append(ANOMALIES, df, "a")
        assert_same_rows(mirror.read(ANOMALIES), df)

    def test_duplicates_staged_by_task_retry_are_not_committed(
        self, spark, monkeypatch
    ):
        mirror = create_embedded_database(spark)
        df = anomalies(spark, 0, 1)
        write = DataFrameWriter.jdbc
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="twice"):
            patch.setattr(
                DataFrameWriter, "jdbc", lambda *args: (write(*args), write(*args))
            )
            mirror.append(ANOMALIES, df, "a")
        assert mirror.read(ANOMALIES).collect() == []
        mirror.append(ANOMALIES, df, "a")
        assert_same_rows(mirror.read(ANOMALIES), df)


class TestWarehouse:
    @pytest.fixture
    def warehouse(self, folder):
        return Warehouse(folder / "it's here", f"test_{uuid.uuid4().hex}")

    def test_redeclaring_tables_preserves_data_and_picks_up_new_files(
        self, spark, warehouse
    ):
        warehouse.declare()
        assert warehouse.by_name(WINDOW_STATS).schema == WINDOW_STATS.schema
        assert warehouse.by_name(ANOMALIES).count() == 0
        warehouse.table(ANOMALIES).append(anomalies(spark, 0), "a")
        warehouse.declare()
        assert warehouse.by_name(ANOMALIES).count() == 1
        warehouse.table(ANOMALIES).append(anomalies(spark, DAY_MINUTES), "b")
        assert_same_rows(warehouse.by_name(ANOMALIES), anomalies(spark, 0, DAY_MINUTES))

    def test_replace_retires_checkpoints_without_deleting_files(self, spark, warehouse):
        warehouse.table(ANOMALIES).append(anomalies(spark, 0), "a")
        old_files = list_data_files(warehouse.root)
        old_checkpoint = warehouse.checkpoint("s").make()
        warehouse.replace(
            lambda generation: generation.table(ANOMALIES).append(
                anomalies(spark, 1), "a"
            )
        )
        assert_same_rows(warehouse.table(ANOMALIES).read(), anomalies(spark, 1))
        assert old_checkpoint.exists() and not warehouse.checkpoint("s").exists()
        assert old_files < list_data_files(warehouse.root)
        assert len(GenerationStore(warehouse.root).retired()) == 1

    def test_catalog_tables_use_new_generation_and_prune_partitions(
        self, spark, warehouse
    ):
        df = anomalies(spark, 1, DAY_MINUTES, None)
        warehouse.table(ANOMALIES).append(anomalies(spark, 0), "a")
        warehouse.declare()
        warehouse.replace(
            lambda generation: generation.table(ANOMALIES).append(df, "a")
        )
        assert spark.table(f"{warehouse.database}.{ANOMALIES.name}").count() == 3

        period_df = warehouse.by_name(ANOMALIES, Period(at(0), at(360)))
        assert_same_rows(period_df, anomalies(spark, 1))
        plan = period_df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan

    def test_retried_retention_archives_each_row_exactly_once(
        self, spark, warehouse, monkeypatch
    ):
        mirror = FolderMirror(warehouse.root / "serving")
        archive = WarehouseGeneration(warehouse.root / "old")
        retention = RetentionManager(warehouse, mirror, archive)
        warehouse.table(ANOMALIES).append(anomalies(spark, -DAY_MINUTES, 0, 0, 10), "a")
        mirror.append(ANOMALIES, warehouse.table(ANOMALIES).read(), "a")
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(FolderMirror, "revise", None)
            retention.apply(at(10))
        retention.apply(at(10))

        assert_same_rows(
            archive.table(ANOMALIES).read(), anomalies(spark, -DAY_MINUTES, 0, 0)
        )
        for retained_df in (warehouse.table(ANOMALIES).read(), mirror.read(ANOMALIES)):
            assert_same_rows(retained_df, anomalies(spark, 10))

    def test_failed_replace_keeps_previous_generation_active(self, spark, warehouse):
        def write_then_fail(generation):
            generation.table(ANOMALIES).append(anomalies(spark, 1), "a")
            raise OSError("disk gone")

        warehouse.table(ANOMALIES).append(anomalies(spark, 0), "a")
        with pytest.raises(OSError, match="disk gone"):
            warehouse.replace(write_then_fail)
        assert_same_rows(warehouse.table(ANOMALIES).read(), anomalies(spark, 0))

    def test_managed_table_with_same_name_is_not_dropped(self, spark, warehouse):
        name = f"{warehouse.database}.{ANOMALIES.name}"
        spark.sql(f"CREATE DATABASE {warehouse.database}")
        anomalies(spark, 0).write.saveAsTable(name)
        with pytest.raises(ValueError, match="not external"):
            warehouse.declare()
        assert spark.table(name).count() == 1


class TestSharedFolder:
    def test_intermediate_data_uses_configured_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert get_output_folder(spark, None).path.startswith(checkpoint_dir)
        checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
        df = cut_lineage(spark.range(3))
        assert (
            set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
            and df.count() == 3
        )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    def test_move_fails_if_target_exists(self, folder):
        with pytest.raises(FileExistsError):
            (folder / "a").make().move_to((folder / "b").make())
