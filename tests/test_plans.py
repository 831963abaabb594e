"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from motewatch.operators.sizing import broadcast_if_small, repartition_if_small
from motewatch.plans import get_all_jobs
from motewatch.session import overridden
from motewatch.sources.archive import read_readings, read_table

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job_or_df):
        is_job = isinstance(job_or_df, str)
        df = (
            get_all_jobs()[job_or_df](spark, data_root / "sf0.001")
            if is_job
            else job_or_df
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    """Return the plan's operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_window_stats_use_one_hash_shuffle_before_lookup_join(spark, plan_of):
    with overridden(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of("window_stats_rows")
    nodes = [node for node in operators(plan) if "Aggregate" in node or "Join" in node]
    assert nodes == ["HashAggregate", "HashAggregate", "BroadcastHashJoin"]
    assert plan.count("hashpartitioning") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan


@pytest.mark.parametrize("job", ["window_stats_rows", "anomaly_rows", "schema_drift"])
def test_messages_are_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_large_lookup_is_not_broadcast(spark, data_root, plan_of):
    readings = read_readings(spark, data_root / "sf0.001")
    lookup = read_table(spark, data_root / "sf0.001", "countries")
    join_condition = readings["country"] == lookup["country_code"]
    with overridden(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = readings.join(
            broadcast_if_small(lookup, max_bytes=10), join_condition
        )
        assert "Broadcast" not in plan_of(joined_df)


def test_only_small_input_is_repartitioned_before_parsing(spark):
    df = spark.range(1, numPartitions=1)
    assert repartition_if_small(df, stored_bytes=10**12) is df
    assert repartition_if_small(df, stored_bytes=10**6).rdd.getNumPartitions() > 1


def test_dashboard_filters_are_pushed_down(plan_of):
    (filters,) = re.findall(r"PushedFilters: .*", plan_of("country_series"))
    assert "EqualTo(metric,P2)" in filters
    assert (
        "GreaterThanOrEqual(window_end" in filters
        and "LessThanOrEqual(window_end" in filters
    )


@pytest.mark.parametrize("job", ["recent_anomalies", "top_countries"])
def test_top_n_queries_avoid_full_sort(plan_of, job):
    nodes = operators(plan_of(job))
    assert "TakeOrderedAndProject" in nodes and "Sort" not in nodes


@pytest.mark.parametrize("job", ["worst_sensors", "nearest_sites"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "alert_lead_in",
        "daily_exposure",
        "humidity_asof",
        "level_shifts",
        "rolling_day_mean",
    ],
)
def test_readings_are_aggregated_before_window_functions(plan_of, job):
    nodes = operators(plan_of(job))
    assert nodes[: nodes.index("Window")].count("HashAggregate") >= 2
