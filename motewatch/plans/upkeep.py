"""Table maintenance jobs: upserts, compaction and reconciliation."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motewatch.folders import get_output_folder
from motewatch.maintenance import consistency
from motewatch.maintenance.readings import LatestReadings
from motewatch.maintenance.statistics import MergedStatistics, write_compacted
from motewatch.operators.records import parse_message_readings
from motewatch.plans import timeline
from motewatch.schemas import ANOMALIES
from motewatch.sinks.serving import FolderMirror
from motewatch.sources.archive import compute_batch_label, read_table


def stats_merge_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic's readings into the stored statistics, updating existing windows."""
    merged_stats = MergedStatistics(get_output_folder(spark, output_dir) / "statistics")
    history_df = read_table(spark, data_dir, "stored_window_stats")
    messages_df = read_table(spark, data_dir, "topic_messages")
    merged_stats.import_history(history_df, compute_batch_label(history_df))
    merged_stats.merge(
        parse_message_readings(messages_df), compute_batch_label(messages_df)
    )
    return merged_stats.table.read()


def readings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = timeline.READING_LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert readings in batches split by arrival time, keeping the last version received."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    target = LatestReadings(get_output_folder(spark, output_dir))
    batch_label = compute_batch_label(readings_df)
    cutoff_conditions = [
        lit(True),
        *[col("received_at") >= cutoff for cutoff in cuts],
        lit(False),
    ]
    for batch_id, (reached_start, reached_end) in enumerate(
        pairwise(cutoff_conditions), start=1
    ):
        target.load(
            readings_df.filter(reached_start & ~reached_end),
            f"{batch_label}-{batch_id}",
        )
    return target.read()


def stats_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hourly_before: datetime = timeline.HOURLY_COMPACTION_CUTOFF,
) -> DataFrame:
    """Deduplicate replayed statistics, merge split windows and roll up older history by hour."""
    stats_df = read_table(spark, data_dir, "stored_window_stats")
    return write_compacted(
        stats_df, hourly_before, get_output_folder(spark, output_dir) / "compacted"
    )


def country_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the country names and regions of stored anomalies from the current lookup."""
    return consistency.write_restated(
        read_table(spark, data_dir, "stored_anomalies"),
        read_table(spark, data_dir, "countries"),
        get_output_folder(spark, output_dir) / "restated",
    )


def mirror_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the mirrored anomalies from the stored ones and return the differences."""
    mirror_copy = FolderMirror(get_output_folder(spark, output_dir) / "serving")
    mirror_copy.replace(ANOMALIES, read_table(spark, data_dir, "served_anomalies"))
    return consistency.repair_mirror(
        mirror_copy, ANOMALIES, read_table(spark, data_dir, "stored_anomalies")
    )


def stats_alert_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where the PM2.5 peak differs between the statistics and the alerts."""
    return consistency.find_peak_mismatches(
        read_table(spark, data_dir, "stored_window_stats"),
        read_table(spark, data_dir, "stored_anomalies"),
    )
