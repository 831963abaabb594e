"""Tests for the wire format: adversarial JSON payloads and published message ordering."""

import math

import pytest
from pyspark.sql.functions import col, lit, nullif

from motewatch.operators.records import decode, parse_message_readings
from motewatch.operators.strict_json import with_json_elements
from motewatch.sources.topics import FolderTopic
from tests import samples

JSON_INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"end":true} junk',
    ',{}],"end":true} junk',
    ',[]],"x":[1',
]


def test_rejects_json_injection_in_trailing_text(spark):
    payloads = [
        samples.record(1, 0, 200) + suffix for suffix in ["", *JSON_INJECTION_PAYLOADS]
    ]
    decoded_df = decode(samples.messages(spark, payloads)).orderBy("msg_offset")
    assert [row.id for row in decoded_df.collect()] == [
        1,
        *[None] * len(JSON_INJECTION_PAYLOADS),
    ]

    bodies = samples.table(
        spark, [("[{}]" + suffix,) for suffix in JSON_INJECTION_PAYLOADS], "body string"
    )
    assert with_json_elements(bodies, "found", col("body")).dropna().collect() == []


@pytest.mark.parametrize(
    ("number", "value"),
    [
        ("48.10", 48.1),
        ("0.00001", 1e-5),
        ("-12345678.5", -12345678.5),
        ("1e999", math.inf),
    ],
)
def test_decode_preserves_original_text_of_unquoted_numbers(spark, number, value):
    messages = samples.messages(
        spark, [samples.record(1, 0, "?").replace('"?"', number)]
    )
    assert decode(messages).first().sensordatavalues[0].value == number
    assert parse_message_readings(messages).first().value == value


def test_publish_preserves_per_key_partition_and_order_with_contiguous_offsets(
    spark, folder
):
    topic = FolderTopic(folder, partitions=3)
    for start, end in ((0, 60), (60, 61), (61, 61), (61, 120)):
        messages = spark.range(start, end, numPartitions=4).select(
            nullif(col("id") % 7, lit(0))
            .cast("string")
            .cast("binary")
            .alias("msg_key"),
            col("id").cast("string").cast("binary").alias("msg_value"),
        )
        topic.publish(messages, f"{start}-{end}")

    pdf = topic.read().orderBy("msg_offset").toPandas()
    assert len(pdf) == 120
    for _, partition in pdf.groupby("msg_partition"):
        assert list(partition.msg_offset) == list(range(len(partition)))
    for _, key_group in pdf.dropna(subset="msg_key").groupby(
        lambda index: bytes(pdf.msg_key[index])
    ):
        assert key_group.msg_partition.nunique() == 1
        assert key_group.msg_value.map(int).is_monotonic_increasing
