"""Tests from raw messages to readings, statistics and alerts. Malformed inputs are intentional."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from motewatch import schemas
from motewatch.analytics import dashboard
from motewatch.functions.times import Period
from motewatch.functions.values import parse_number, parse_time
from motewatch.operators import alerts, records, statistics
from motewatch.operators.enrich import with_country
from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import at


def make_record_json(record_id, time_suffix, country, *metric_values, **overrides):
    measurements = [
        {"value_type": metric, "value": value} for metric, value in metric_values
    ]
    fields = {
        "id": record_id,
        "timestamp": f"2024-01-01{time_suffix}",
        "sensordatavalues": measurements,
    }
    return json.dumps(
        fields | ({"location": {"country": country}} if country else {}) | overrides
    )


EDGE_CASES = [
    make_record_json(
        1, " 00:00:00", "DE", ("P2", "10"), ("P1", "400"), sensor={"id": 901}
    ),
    make_record_json(
        2, " 00:04:59", "DE", ("P2", "150"), ("humidity", "n/a"), extra=True
    ),
    make_record_json(3, " 00:02:00", "FR", ("P2", "200")),
    make_record_json(4, " 00:05:00", "ZZ", ("P2", "150.5")),
    make_record_json(4, " 00:05:00", "ZZ", ("P2", "150.5")),
    make_record_json(5, " 00:06:00", None, ("P2", 300)),
    make_record_json(6, "T00:07:00", "DE", ("P2", "999")),
    make_record_json(7, " 00:07:00", "DE"),
    make_record_json(8, " 00:07:00", "DE", sensordatavalues=None),
    make_record_json(9, " 00:08:00", "US", (None, "5"), ("p2", "500")),
    "{not json",
]


@pytest.fixture(scope="module")
def readings(spark):
    return records.parse_message_readings(samples.messages(spark, EDGE_CASES))


@pytest.fixture(scope="module")
def countries(spark):
    return samples.table(spark, samples.COUNTRIES, schemas.COUNTRY)


def test_country_statistics_handle_edge_cases(readings, countries):
    first_window = (at(0), at(5))
    second_window = (at(5), at(10))
    assert_same_rows(
        statistics.compute_country_statistics(readings, countries),
        [
            (*first_window, "DE", "Germany", "Europe", "P1", 400.0, 400.0, 400.0, 1),
            (*first_window, "DE", "Germany", "Europe", "P2", 80.0, 10.0, 150.0, 2),
            (*first_window, "FR", "France", "Europe", "P2", 200.0, 200.0, 200.0, 1),
            (*second_window, None, None, None, "P2", 300.0, 300.0, 300.0, 1),
            (*second_window, "US", "United States", "Americas", None, 5.0, 5.0, 5.0, 1),
            (
                *second_window,
                "US",
                "United States",
                "Americas",
                "p2",
                500.0,
                500.0,
                500.0,
                1,
            ),
            (*second_window, "ZZ", None, None, "P2", 150.5, 150.5, 150.5, 2),
        ],
    )


def test_alerts_use_exclusive_threshold_match_case_and_keep_duplicates(
    readings, countries
):
    alerts_df = alerts.anomalies(readings, countries).select(
        "sensor_id", "value", "alert"
    )
    expected = [(3, 200.0), (4, 150.5), (4, 150.5), (5, 300.0)]
    assert_same_rows(alerts_df, [(*alert, "HIGH_PM25") for alert in expected])


def test_regions_weight_countries_equally_and_rankings_fall_back_to_codes(
    readings, countries
):
    stats_df = statistics.compute_country_statistics(readings, countries)
    period = Period(at(5), at(10))
    assert collect_rows(dashboard.region_series(stats_df, period)) == [
        (at(5), "Europe", 140.0)
    ]
    assert collect_rows(dashboard.top_countries(stats_df, period)) == [
        ("Germany", 3),
        ("United States", 2),
        ("ZZ", 2),
        ("France", 1),
    ]


def test_id_field_can_select_physical_sensor_id(spark):
    decoded_df = records.decode(samples.messages(spark, EDGE_CASES[:1]))
    readings_df = records.to_readings(decoded_df, id_field="sensor.id")
    assert {row.sensor_id for row in readings_df.collect()} == {901}


def test_enrichment_preserves_row_count(readings, countries):
    assert with_country(readings, countries).count() == readings.count() == 9


def test_parse_number(spark):
    cases = [
        *[
            (text, None)
            for text in (None, "", "abc", "1,5", "1_000", "12f", "0x1p3", "3.1 µg", ".")
        ],
        *[(" 1.5 ", 1.5), ("1e3", 1000.0), ("-.5E-1", -0.05), ("+2.", 2.0)],
        *[
            ("NaN", math.nan),
            (" nan", math.nan),
            ("inf", math.inf),
            ("-Infinity", -math.inf),
        ],
    ]
    df = samples.table(spark, [case[:1] for case in cases], "text string")
    assert_same_rows(df.withColumn("number", parse_number(col("text"))), cases)


def test_parse_time(spark):
    invalid = [
        None,
        "2024",
        "2024-01-01 00:01",
        "2024-1-01 00:01:00",
        "2024-01-01T00:01:00",
        "2024-01-01 00:01:00\n",
        " 2024-01-01 00:01:00",
        "2024-01-01 00:01:00+01:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    cases = [("2024-01-01 00:01:00", at(1)), *[(text, None) for text in invalid]]
    df = samples.table(spark, [case[:1] for case in cases], "text string")
    assert_same_rows(df.withColumn("time", parse_time(col("text"))), cases)


def test_malformed_documents_parse_to_null(spark):
    malformed = [
        *[None, "", " ", "null", "7", '"text"', "[]", '[{"id": 1}]'],
        *[
            '{"id": 1',
            '{"id": 1, "location": {"country": "DE"}',
            '{"id": 1,}',
            "{'id': 1}",
        ],
        *[
            '{"id": 1} x',
            '{"id": 1}}',
            '{"id": 1}{"id": 2}',
            '{"id": 1}, {"id": 2}',
            '{"id": 1}]}',
        ],
        *[
            '{"id": 1, "x": NaN}',
            '{"id": 1, "x": "\\q"}',
            '{"id": 01}',
            b'{"id": 1, "x": "\xff"}',
        ],
    ]
    parsed_df = records.with_parsed_record(samples.messages(spark, malformed))
    assert parsed_df.filter(col("record").isNotNull()).collect() == []


def test_type_mismatch_does_not_affect_other_fields(spark):
    documents = [
        '{"id": "1", "timestamp": 5, "location": 3,'
        ' "sensor": {"id": 1.5, "sensor_type": {"name": true}}}',
        '{"sensordatavalues": [7, {"value": 2.5, "value_type": "P2"}, null, "{}"], "id": 2}',
        '{"sensordatavalues": {"value": 1}, "ID": 9, "location": {"country": "\\u00e4"}}',
        ' {"sensordatavalues": []}\n',
    ]
    assert_same_rows(
        records.decode(samples.messages(spark, documents), keep=["msg_offset"]),
        [
            (0, None, "5", None, (None, ("true",)), None),
            (1, 2, None, None, None, [None, ("2.5", "P2"), None, None]),
            (2, None, None, ("ä", None, None), None, None),
            (3, None, None, None, None, []),
        ],
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=float.fromhex), dict)
    except ValueError:
        return False


@st.composite
def damaged_documents(draw):
    text = draw(st.sampled_from(EDGE_CASES))
    start = draw(st.integers(0, len(text)))
    end = draw(st.sampled_from([start, start + 1, len(text)]))
    return text[:start] + draw(st.text('{}[]",:\\ 1e.', max_size=2)) + text[end:]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_documents(), min_size=100, max_size=100))
def test_json_validation_matches_stdlib_parser(spark, texts):
    parsed_df = records.with_parsed_record(samples.messages(spark, texts))
    validity_df = parsed_df.select(
        col("msg_value").cast("string"), col("record").isNotNull()
    )
    assert_same_rows(validity_df, [(text, is_json_object(text)) for text in texts])


def test_rejection_reasons_follow_precedence_order(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        (b"\xff", "malformed"),
        ("[]", "malformed"),
        ("{}", "bad_time"),
        (make_record_json(1, " 00:00:00", "DE"), "no_measurements"),
        (
            make_record_json(1, " 00:00:00", "DE", sensordatavalues="x"),
            "no_measurements",
        ),
        (
            make_record_json(1, " 00:00:00", "DE", sensordatavalues=[1]),
            "no_numeric_value",
        ),
        (
            make_record_json(1, " 00:00:00", "DE", ("P2", "n/a"), ("P2", None)),
            "no_numeric_value",
        ),
        (make_record_json(1, " 00:00:00", "DE", ("P2", "n/a"), ("P2", "nan")), None),
    ]
    validated_df = records.with_rejection_reason(
        samples.messages(spark, [value for value, _ in cases])
    )
    assert [row.reason for row in validated_df.sort("msg_offset").collect()] == [
        reason for _, reason in cases
    ]


def test_nan_triggers_alert_when_omitted_from_parquet_statistics(spark, folder):
    source = samples.FileStreamSource(folder, schemas.ARCHIVED_READING)
    source.add([samples.make_reading(0, 10.0), samples.make_reading(1, math.nan)])
    readings_df = spark.read.parquet(source.folder.path)
    assert alerts.flag_anomalies(readings_df).count() == 1
    assert (
        alerts.flag_anomalies(readings_df, alerts.AlertRule(finite_only=True)).count()
        == 0
    )
