"""Feed and topic health checks: offset gaps, duplicates, late data and schema drift."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    json_object_keys,
    lit,
    map_keys,
    size,
    struct,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from motewatch import schemas
from motewatch.defaults import STATISTICS_TRIGGER, WINDOW
from motewatch.folders import cut_lineage
from motewatch.functions.times import DAY, to_seconds, time_bucket_index
from motewatch.functions.values import all_not_null, try_decode_utf8
from motewatch.operators.records import POSITION_COLUMNS, parse_message_readings
from motewatch.operators.sequences import with_preceding_max, with_next_row
from motewatch.operators.snapshots import split_snapshots
from motewatch.operators.strict_json import with_json_object

_INSPECTED_OBJECTS = ("location", "sensor")
_OFFSETS_PER_CHUNK = 1_000_000
_OFFSET_RANGE_SCHEMA = schemas.struct_of(
    msg_partition=IntegerType(),
    first=LongType(),
    last=LongType(),
    first_time=TimestampType(),
    last_time=TimestampType(),
)


def find_undeclared_fields(messages: DataFrame) -> DataFrame:
    """Find top-level, ``location`` and ``sensor`` fields that are not in the record schema."""

    def get_undeclared(parent: str, field_names: Column, schema: StructType) -> Column:
        extra_fields = array_except(coalesce(field_names, array()), lit(schema.names))
        return transform(
            extra_fields,
            lambda name: struct(lit(parent).alias("parent"), name.alias("member")),
        )

    json_text = try_decode_utf8(col("msg_value"))
    string_map_type = MapType(StringType(), StringType())
    nested_schema = schemas.struct_of(
        **dict.fromkeys(_INSPECTED_OBJECTS, string_map_type)
    )
    records = with_json_object(messages, "record", json_text, nested_schema).filter(
        col("record").isNotNull()
    )
    undeclared_fields = concat(
        get_undeclared("record", json_object_keys(json_text), schemas.RECORD),
        *[
            get_undeclared(
                name, map_keys(f"record.{name}"), schemas.RECORD[name].dataType
            )
            for name in _INSPECTED_OBJECTS
        ],
    )
    occurrences = records.select("broker_time", inline(undeclared_fields))
    return occurrences.groupBy("parent", "member").agg(
        count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def compute_snapshot_overlap(snapshots: DataFrame) -> DataFrame:
    """Count the unkeyed, new and previously fetched records in each valid snapshot."""
    keys = F.filter(
        transform(
            "elements.members", lambda record: array(record["id"], record["timestamp"])
        ),
        lambda key: key[0].isNotNull() & key[1].isNotNull(),
    )
    valid_snapshots = (
        split_snapshots(snapshots)
        .filter(all_not_null("elements"))
        .withColumn("keys", keys)
    )
    poll = struct(
        "fetched_at",
        "snapshot_id",
        size("elements").cast("long").alias("records"),
        size("keys").cast("long").alias("keyed"),
    )
    # Add a unique sentinel key to each snapshot. It is always first seen in that snapshot, so
    # snapshots with no new records stay in the result without parsing the bodies a second time.
    sentinel_key = array(col("snapshot_id").cast("string"))
    snapshot_keys = valid_snapshots.select(
        poll.alias("poll"), explode(array_append("keys", sentinel_key)).alias("key")
    )
    first_seen = snapshot_keys.groupBy("key").agg(F.min("poll").alias("poll"))
    counts = first_seen.groupBy("poll").agg((count("*") - 1).alias("new_records"))
    return counts.select(
        "poll.snapshot_id",
        "poll.records",
        (col("poll.records") - col("poll.keyed")).alias("unkeyed"),
        "new_records",
        (col("poll.keyed") - col("new_records")).alias("repeated"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the captured messages of each partition."""
    positions = messages.select(*POSITION_COLUMNS, "broker_time")
    offset_ranges = positions.mapInArrow(_collapse_offset_ranges, _OFFSET_RANGE_SCHEMA)
    chunk = floor(col("first") / _OFFSETS_PER_CHUNK)
    range_pairs = with_next_row(offset_ranges, ["msg_partition"], "first", chunk)
    prev_offset = col("last")
    next_offset = col("next.first")
    return range_pairs.filter(next_offset - prev_offset > 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing"),
        col("last_time").alias("time_before"),
        col("next.first_time").alias("time_after"),
    )


def simulate_watermark_drops(
    messages: DataFrame,
    delays_minutes: Sequence[int] = (0, 5, 10, 30, 60),
    trigger: timedelta = STATISTICS_TRIGGER,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Count the readings each watermark delay would drop, given one micro-batch per ``trigger``."""
    arrivals = (
        parse_message_readings(messages, keep=["broker_time"])
        .groupBy(
            time_bucket_index("broker_time", trigger).alias("batch"),
            ((time_bucket_index("event_time", window) + 1) * to_seconds(window)).alias(
                "window_end"
            ),
        )
        .agg(
            count("*").alias("readings"),
            F.max(unix_seconds("event_time")).alias("newest"),
        )
    )
    day = floor(col("batch") / (DAY / trigger))
    with_max_event_time = with_preceding_max(
        cut_lineage(arrivals), "clock", "newest", "batch", day
    )

    lateness_minutes = (col("clock") - col("window_end")) / 60
    per_window = with_max_event_time.groupBy("window_end").agg(
        F.sum("readings").alias("readings"),
        *[
            F.sum(when(lateness_minutes >= delay, col("readings"))).alias(
                f"lost_{delay}"
            )
            for delay in delays_minutes
        ],
    )
    delay_stats = [
        struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("readings")).alias("readings"),
            zeroifnull(F.sum(f"lost_{delay}")).alias("lost"),
            count(f"lost_{delay}").alias("windows_hit"),
        )
        for delay in delays_minutes
    ]
    return per_window.agg(array(*delay_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def _collapse_offset_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive offsets into ranges. Files are mostly sorted, so the output is small."""
    for batch in batches:
        partitions, offsets, times = batch.sort_by(
            [(key, "ascending") for key in POSITION_COLUMNS]
        ).columns
        boundaries = np.flatnonzero(
            (np.diff(partitions) != 0) | (np.diff(offsets) != 1)
        )
        starts, ends = np.insert(boundaries + 1, 0, 0), np.append(
            boundaries, len(batch) - 1
        )
        bounds = [
            column.take(indices)
            for column in (offsets, times)
            for indices in (starts, ends)
        ]
        yield pa.record_batch(
            [partitions.take(starts), *bounds], names=_OFFSET_RANGE_SCHEMA.names
        )
