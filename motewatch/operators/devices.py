"""Process posts from stand-alone climate devices. All steps support batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    length,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from motewatch import schemas
from motewatch.defaults import CLIMATE_METRICS
from motewatch.functions.messages import header, build_headers
from motewatch.functions.values import is_finite, parse_number
from motewatch.operators.strict_json import with_json_object

_PAYLOAD_SCHEMA = (
    "device_id string, temperature double, humidity double, timestamp double"
)


def with_parsed_post(requests: DataFrame) -> DataFrame:
    """Parse the body into a ``post`` column, null unless it is a well-formed JSON object."""
    return with_json_object(requests, "post", col("body"), schemas.DEVICE_POST)


def posts_to_messages(posts: DataFrame) -> DataFrame:
    """Build one unkeyed message per accepted post, timestamped with ``received_at``.

    Device clocks are not trusted, so any timestamp inside the post is ignored.
    """
    payload = struct(
        "post.device_id",
        *[
            parse_number(col("post")[metric]).alias(metric)
            for metric in CLIMATE_METRICS
        ],
        (unix_micros("received_at") / 1e6).alias("timestamp"),
    )
    return posts.filter(col("post").isNotNull()).select(
        to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        build_headers("request_id").alias("headers"),
    )


def get_rejected_requests(posts: DataFrame) -> DataFrame:
    """Return requests that failed to parse, with their original columns and a ``reason``."""
    reason = when(length("body") > 0, "not_an_object").otherwise("empty")
    return posts.filter(col("post").isNull()).drop("post").withColumn("reason", reason)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode device topic messages into payload fields and the originating ``request_id``."""
    decoded = messages.withColumn(
        "payload", from_json(col("msg_value").cast("string"), _PAYLOAD_SCHEMA)
    )
    return decoded.select(header("request_id", "bigint"), "payload.*")


def parse_device_readings(requests: DataFrame) -> DataFrame:
    """Return one reading per finite temperature or humidity, with ``received_at`` as event time."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            parse_number(col("post")[metric]).alias("value"),
        )
        for metric in CLIMATE_METRICS
    ]
    readings = with_parsed_post(requests).select(
        "post.device_id",
        col("received_at").alias("event_time"),
        inline(array(*metric_structs)),
    )
    return readings.filter(is_finite(col("value")))
