"""Convert polled feed responses, each a JSON array of records, into topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    map_contains_key,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from motewatch import schemas
from motewatch.functions.messages import build_headers, build_record_key
from motewatch.operators.strict_json import with_pushdown_barrier, with_json_elements

_MIN_HTTP_ERROR_STATUS = 400


def split_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace each response body with its parsed ``elements``, or null if the poll failed.

    Each element has its raw JSON as ``payload`` and its top-level fields as the string map
    ``members``; both are null if the element is not a JSON object.
    """

    def parse_element(payload: Column) -> Column:
        fields = from_json(payload, "map<string,string>")
        return struct(payload.alias("payload"), fields.alias("members"))

    successful_body = when(col("http_status") < _MIN_HTTP_ERROR_STATUS, col("body"))
    with_payloads = with_json_elements(snapshots, "payloads", successful_body).drop(
        "body"
    )
    return with_pushdown_barrier(
        with_payloads, "elements", transform("payloads", parse_element)
    ).drop("payloads")


def parse_snapshot_records(parsed_snapshots: DataFrame) -> DataFrame:
    """Return one row per element of each valid snapshot, parsed with the record schema."""
    elements = parsed_snapshots.select(
        "snapshot_id", posexplode("elements.payload").alias("record_index", "payload")
    )
    decoded = elements.withColumn("record", from_json("payload", schemas.RECORD))
    return decoded.select("snapshot_id", "record_index", "record.*")


def snapshots_to_messages(parsed_snapshots: DataFrame) -> DataFrame:
    """Build one keyed message per record, stopping at a snapshot's first element without a key."""
    records = parsed_snapshots.select(
        "snapshot_id",
        posexplode(F.slice("elements", lit(1), _publishable_count())).alias(
            "record_index", "record"
        ),
    )
    fields = col("record.members")
    return records.select(
        build_record_key(fields["id"], fields["timestamp"]).alias("msg_key"),
        col("record.payload").cast("binary").alias("msg_value"),
        build_headers("snapshot_id", "record_index").alias("headers"),
    )


def find_snapshot_errors(parsed_snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that were not fully published, with the reason in ``problem``."""
    status = col("http_status")
    error_reason = (
        when(status.isNull(), "no_response")
        .when(status >= _MIN_HTTP_ERROR_STATUS, "error_status")
        .when(col("records").isNull(), "not_an_array")
        .when(col("published") < col("records"), "cut_short")
    )
    snapshot_counts = parsed_snapshots.select(
        "snapshot_id",
        "fetched_at",
        "http_status",
        array_size("elements").alias("records"),
        coalesce(_publishable_count(), lit(0)).alias("published"),
    )
    return snapshot_counts.withColumn("problem", error_reason).filter(
        col("problem").isNotNull()
    )


def records_to_messages(records: DataFrame) -> DataFrame:
    """Build one keyed message per decoded record, for backfilling a topic from an archive."""
    return records.select(
        build_record_key(col("id"), col("timestamp")).alias("msg_key"),
        to_json(struct(*schemas.RECORD.names), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def _publishable_count() -> Column:
    """Count the elements before the first one missing an ``id`` or ``timestamp`` field."""

    def has_key(fields: Column) -> Column:
        has_key_fields = map_contains_key(fields, "id") & map_contains_key(
            fields, "timestamp"
        )
        return fields.isNotNull() & has_key_fields

    has_key_flags = transform("elements.members", has_key)
    return (array_position(array_append(has_key_flags, False), False) - 1).cast("int")
