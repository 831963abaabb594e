"""Parquet tables with idempotent batch writes.

Every write has a batch label and is committed by renaming fully written directories, so a retry
detects the earlier attempt and adds no duplicates. Files are never overwritten or deleted. Each
table requires a single writer and, like streaming checkpoints, atomic directory renames.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from motewatch.folders import Folder
from motewatch.functions.times import Period, utc, utc_day
from motewatch.sinks.generations import GenerationStore

_BATCHES_DIR = "_batches"
_REVISING_DIR = "_revising"
_RETIRED_DIR = "_retired"
_DAY_PARTITION_PREFIX = "day="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An upsert table compacts its newest runs once there are this many of similar size.
_RUNS_PER_MERGE = 4


@dataclass(frozen=True)
class AppendTable:
    """A table of batches, partitioned as ``day=<UTC day of time_column>/batch=<label>/``.

    Disable ``rebalance`` for batches that are already evenly shuffled and span few days.
    """

    folder: Folder
    schema: StructType
    time_column: str
    rebalance: bool = True

    def append(self, rows: DataFrame, batch_label: str) -> None:
        """Append a batch. Reusing a label only completes an interrupted write."""
        self._finish_revisions()
        output_df = rows.select(*self.schema.names)
        staging_dir = self.folder / _BATCHES_DIR / batch_label
        write = partial(
            _write_by_day, output_df, self.time_column, rebalance=self.rebalance
        )
        staging_dir.create_once(write)
        for day_dir in staging_dir.children(_DAY_PARTITION_PREFIX):
            day_dir.move_to(self.folder / day_dir.name / f"batch={batch_label}")

    def revise(
        self,
        period: Period,
        transform: Callable[[DataFrame], DataFrame],
        batch_label: str,
    ) -> None:
        """Replace the rows in ``period`` with the result of ``transform``, once per label.

        Each affected day partition is rewritten as a single batch. Its earlier batch labels stay
        recorded, so retrying one of those batches is still a no-op.
        """

        def write_revision(staging_dir: Folder) -> None:
            day_dirs = self._days(*period.first_and_last_day())
            df = read_folders(self.folder.spark, day_dirs, self.schema)
            in_period = period.covers(self.time_column)
            revised_df = transform(df.filter(in_period)).select(*self.schema.names)
            _write_by_day(
                df.filter(~in_period).unionByName(revised_df),
                self.time_column,
                staging_dir,
            )
            for day_dir in day_dirs:
                (staging_dir / day_dir.name).make()

        self._finish_revisions()
        if not self.has_batch(batch_label):
            (self.folder / _REVISING_DIR / batch_label).create_once(write_revision)
            self._finish_revisions()

    def compact(self) -> None:
        """Compact day partitions with multiple batches, rewriting consecutive ones together."""
        day_dirs = self._days(date.min, date.max)
        for needs_compaction, group in groupby(
            day_dirs, lambda day_dir: len(day_dir.children()) > 1
        ):
            if needs_compaction:
                days = [
                    day_dir.name.removeprefix(_DAY_PARTITION_PREFIX)
                    for day_dir in group
                ]
                period = Period(utc(days[0]), utc(days[-1]))
                self.revise(period, lambda rows: rows, f"compacted-{uuid.uuid4().hex}")

    def superseded(self) -> list[Folder]:
        """List the directories replaced by revisions, for a retention policy to delete."""
        return (self.folder / _RETIRED_DIR).children()

    def has_batch(self, batch_label: str) -> bool:
        """Return whether the batch is already written, so re-appending cannot change its rows."""
        return (self.folder / _BATCHES_DIR / batch_label).exists()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or only those in ``period``, pruning the other day partitions."""
        if period is None:
            return read_folders(
                self.folder.spark,
                self.folder.children(_DAY_PARTITION_PREFIX),
                self.schema,
            )
        day_dirs = self._days(*period.first_and_last_day())
        df = read_folders(self.folder.spark, day_dirs, self.schema)
        return df.filter(period.covers(self.time_column))

    def read_days(self, days: Iterable[date | None], margin: int = 0) -> DataFrame:
        """Read rows within ``margin`` days of ``days``; ``None`` selects the null partition."""
        days, offsets = set(days), range(-margin, margin + 1)
        ordinals = {
            day.toordinal() + offset for day in days - {None} for offset in offsets
        }
        partition_values = {
            str(date.fromordinal(n)) for n in ordinals if 0 < n <= date.max.toordinal()
        }
        partition_values |= {_NULL_PARTITION} if None in days else set()
        day_dirs = [
            day
            for day in self.folder.children(_DAY_PARTITION_PREFIX)
            if day.name[len(_DAY_PARTITION_PREFIX) :] in partition_values
        ]
        return read_folders(self.folder.spark, day_dirs, self.schema)

    def read_batch(self, batch_label: str) -> DataFrame:
        """Read the rows stored under a batch label."""
        batch_dirs = [
            day_dir / f"batch={batch_label}"
            for day_dir in self.folder.children(_DAY_PARTITION_PREFIX)
        ]
        return read_folders(
            self.folder.spark, list(filter(Folder.exists, batch_dirs)), self.schema
        )

    def read_last_day(self) -> DataFrame:
        """Read the latest non-empty day partition."""
        return read_folders(
            self.folder.spark, self._days(date.min, date.max)[-1:], self.schema
        )

    def _days(self, first_day: date, last_day: date) -> list[Folder]:
        """List day partitions in range, in order. Names are not parsed, so bad ones cannot raise."""
        day_dirs = self.folder.children(_DAY_PARTITION_PREFIX)
        return [
            day
            for day in day_dirs
            if f"{_DAY_PARTITION_PREFIX}{first_day}"
            <= day.name
            <= f"{_DAY_PARTITION_PREFIX}{last_day}"
        ]

    def _finish_revisions(self) -> None:
        """Commit staged revisions by swapping in their partitions, resuming interrupted swaps."""
        for revision in (self.folder / _REVISING_DIR).children():
            for day_dir in revision.children(_DAY_PARTITION_PREFIX):
                active_dir = self.folder / day_dir.name
                retired_dir = self.folder / _RETIRED_DIR / revision.name / day_dir.name
                if not retired_dir.exists():
                    active_dir.make().move_to(retired_dir)
                is_empty = not day_dir.children()
                day_dir.move_to(
                    (retired_dir if is_empty else active_dir) / f"batch={revision.name}"
                )
            revision.move_to(self.folder / _BATCHES_DIR / revision.name)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a linked list of *runs* of changes.

    ``resolve`` deduplicates rows by key; their ``run`` column is higher for later changes. A merge
    only adds a run, and a read deduplicates across the few active runs. Runs of similar size are
    compacted periodically, so each row is rewritten a logarithmic number of times in total.
    """

    folder: Folder
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def merge(self, changes_df: DataFrame, batch_label: str) -> None:
        """Upsert ``changes_df``, unless a batch with this label was already applied."""
        runs = self._runs()
        for latest_run in runs[:1]:
            (self.folder / "_applied" / latest_run.name.partition("-")[2]).make()
        if (self.folder / "_applied" / batch_label).exists():
            return

        num_to_compact = _count_runs_to_compact(runs)
        combined_df = self._union(
            runs[:num_to_compact], changes_df.select(*self.schema.names)
        )
        new_run = self.folder / "runs" / f"{uuid.uuid4().hex[:12]}-{batch_label}"
        self.resolve(combined_df).select(*self.schema.names).write.parquet(new_run.path)
        for previous_run in runs[num_to_compact : num_to_compact + 1]:
            (new_run / "_follows" / previous_run.name).make()
        # Renaming the head pointer commits the new run atomically.
        if runs:
            (self.folder / "head" / runs[0].name).move_to(
                self.folder / "head" / new_run.name
            )
        else:
            (self.folder / "head" / new_run.name).make()

    def read(self) -> DataFrame:
        runs = self._runs()
        if len(runs) <= 1:
            return read_folders(self.folder.spark, runs, self.schema)
        return self.resolve(self._union(runs)).select(*self.schema.names)

    def read_unresolved(self) -> DataFrame:
        """Read active runs without deduplicating, for callers that resolve only some keys."""
        return read_folders(self.folder.spark, self._runs(), self.schema)

    def superseded(self) -> list[Folder]:
        """List the runs that new readers no longer need, for a retention policy to delete."""
        active_runs = self._runs()
        return [
            run for run in (self.folder / "runs").children() if run not in active_runs
        ]

    def _runs(self) -> list[Folder]:
        """List the active runs, newest first."""
        runs, pointer = [], self.folder / "head"
        while entries := pointer.children():
            runs.append(self.folder / "runs" / entries[0].name)
            pointer = runs[-1] / "_follows"
        return runs

    def _union(self, runs: Sequence[Folder], *newer_dfs: DataFrame) -> DataFrame:
        dfs = [
            *newer_dfs,
            *(read_folders(self.folder.spark, [run], self.schema) for run in runs),
        ]
        versioned_dfs = (df.withColumn("run", lit(-age)) for age, df in enumerate(dfs))
        return reduce(DataFrame.unionByName, versioned_dfs)


def make_upsert_resolver(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a last-write-wins resolver that keeps the latest row for each key."""

    def resolve(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc("run")))
        return rows.withColumn("run", row_number).filter("run = 1")

    return resolve


def rewrite_table(
    rows: DataFrame,
    folder: Folder,
    partition_time_column: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write a full table as the next generation of ``folder`` and read it back.

    ``check`` validates the written data and can raise an error to abort the commit.
    """

    def write_generation(generation_dir: Folder) -> None:
        if partition_time_column is None:
            rows.write.parquet(generation_dir.path)
        else:
            _write_by_day(rows, partition_time_column, generation_dir)
        if check is not None:
            check(read_folders(folder.spark, [generation_dir], rows.schema))

    GenerationStore(folder).replace(write_generation)
    return read_folders(folder.spark, [GenerationStore(folder).current()], rows.schema)


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[folder.path for folder in folders])


def _count_runs_to_compact(runs: Sequence[Folder]) -> int:
    """Return the maximum number of newest runs whose total size is several times the largest."""
    sizes = [run.size() for run in runs]
    eligible_counts = (
        count
        for count in range(len(runs), _RUNS_PER_MERGE - 1, -1)
        if sum(sizes[:count]) >= (_RUNS_PER_MERGE - 1) * max(sizes[:count])
    )
    return next(eligible_counts, 0)


def _write_by_day(
    rows: DataFrame, time_column: str, folder: Folder, rebalance: bool = True
) -> None:
    """Write Parquet partitioned by UTC day, sorting each file by time to enable data skipping."""
    dated_df = rows.withColumn("day", utc_day(time_column))
    if rebalance:
        dated_df = _rebalance(dated_df, "day")
    dated_df.sortWithinPartitions("day", time_column).write.partitionBy("day").parquet(
        folder.path
    )


def _rebalance(rows: DataFrame, partition_column: str) -> DataFrame:
    """Coalesce small partitions to avoid small files, and split large ones across tasks.

    Requires adaptive query execution. Without it, as in stateful streams, this is a no-op.
    """
    is_adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance", partition_column) if is_adaptive else rows
