"""Test every job against its reference SQL on the archive, a dirty copy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from motewatch.plans import get_all_jobs, sql
from tests import archives
from tests.comparing import assert_matches_reference_sql, query_duckdb, collect_rows

JOBS = get_all_jobs()

# The dirty dataset also runs with non-default Spark settings, which must not affect any result.
SPARK_CONF_BY_DATASET = {
    "archive": {},
    "roughened": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "64k",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


def check(spark, job, variant, data_dir):
    session = spark.newSession()
    for key, value in SPARK_CONF_BY_DATASET[variant].items():
        session.conf.set(key, value)
    result_df = JOBS[job](session, str(data_dir))
    if job in sql.list_sql_jobs():
        assert_matches_reference_sql(result_df, job, data_dir)
    elif variant == "empty":
        assert result_df.collect() == []
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Run the selected job checks concurrently, as small jobs spend most of their time waiting."""
    data_dirs = {
        "archive": data_root / "sf0.01",
        "roughened": archives.write_dirty_archive(
            data_root / "sf0.001", tmp_path_factory.mktemp("rough")
        ),
        "empty": archives.write_empty_archive(
            data_root / "sf0.001", tmp_path_factory.mktemp("empty")
        ),
    }
    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["variant"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(check, spark, *case, data_dirs[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("variant", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("job", JOBS)
def test_job(outcomes, job, variant):
    outcomes[job, variant].result()


@pytest.mark.parametrize(
    "job",
    ["snapshot_publish", "topic_replay", "dual_sink_recovery", "stream_live_stats"],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, data_root, tmp_path, job):
    data_dir = data_root / "sf0.001"
    JOBS[job](spark, data_dir, str(tmp_path))
    first_run_files = set(tmp_path.rglob("*.parquet"))
    assert_matches_reference_sql(
        JOBS[job](spark, data_dir, str(tmp_path)), job, data_dir
    )
    assert set(tmp_path.rglob("*.parquet")) == first_run_files


def test_new_input_is_added_to_existing_output(spark, data_root, tmp_path):
    jobs = [
        "stats_merge_upsert",
        "readings_upsert",
        "snapshot_publish",
        "keyed_publish",
    ]
    jobs += [
        "device_payloads",
        "parquet_append_sink",
        "jdbc_append_sink",
        "serving_table_scan",
    ]
    jobs += ["catalog_tables", "anomaly_total", "stream_live_stats"]
    empty_data_dir = archives.write_empty_archive(data_root / "sf0.001", tmp_path)
    for job in jobs:
        JOBS[job](spark, empty_data_dir, f"{tmp_path}/{job}")
        result_df = JOBS[job](spark, data_root / "sf0.001", f"{tmp_path}/{job}")
        assert_matches_reference_sql(result_df, job, data_root / "sf0.001")


def test_streams_keep_pre_epoch_readings(spark, data_root, tmp_path):
    jobs = ["stream_window_stats", "stream_application", "stream_checkpoint_resume"]
    jobs += ["stream_combined_climate", "stream_sliding_stats", "stream_fog_alerts"]
    jobs += ["stream_alert_incidents"]
    data_dir = archives.write_reset_clock_archive(data_root / "sf0.001", tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda job: check(spark, job, "archive", data_dir), jobs))


@pytest.mark.parametrize(
    "job", ["country_series", "region_series", "recent_anomalies", "top_countries"]
)
def test_charts_and_rankings_match_reference_sort_order(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    result_df = JOBS[job](spark, data_dir)
    expected = query_duckdb(data_dir, sql.load_query(job))
    assert [row[0] for row in collect_rows(result_df)] == [
        row[0] for row in collect_rows(expected)
    ]


def test_every_reference_query_has_matching_job():
    assert set(sql.list_sql_jobs()) <= set(JOBS)
