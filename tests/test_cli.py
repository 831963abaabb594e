"""End-to-end CLI tests, from file ingestion to the dashboard."""

import pytest

from motewatch.cli import main
from motewatch.maintenance.installation import EphemeralCatalogWarning
from motewatch.models.linear import UntrainedModelWarning
from motewatch.schemas import COUNTRY
from motewatch.streaming.silence import InactivityMonitor
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.samples import COUNTRIES, at, record, table


def test_pipeline_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "poll.json").write_text(
        f"[{record(1, 0, 120)}, {record(2, 30, 8)}]"
    )
    table(spark, COUNTRIES, COUNTRY).write.parquet(f"{tmp_path}/countries")
    topic_arg = f"--topic={tmp_path}/topic"
    serving_arg = f"--serving={tmp_path}/serving"
    warehouse_args = [f"--warehouse={tmp_path}/warehouse", "--database=cli_test"]

    with pytest.warns(EphemeralCatalogWarning):
        main(["setup", *warehouse_args, f"--countries={tmp_path}/countries"])
    common_args = [
        topic_arg,
        serving_arg,
        *warehouse_args,
        capsys.readouterr().out.strip(),
        "--threshold=100",
    ]
    main(
        [
            "publish",
            f"--landed={tmp_path}/landed",
            topic_arg,
            f"--state={tmp_path}/state",
            "--once",
        ]
    )
    main(["replay", topic_arg, f"--state={tmp_path}/replay"])
    assert '{"id":2,' in capsys.readouterr().out

    main(["stream", *common_args, "--start=earliest", "--once"])
    main(
        [
            "dashboard",
            serving_arg,
            "--period",
            "2024-01-01",
            "2024-01-02",
            f"--save={tmp_path}/panels",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/panels"),
        [
            ("country_series", at(5), "DE", 120.0),
            ("region_series", at(5), "Europe", 120.0),
            ("top_countries", None, "Germany", 1.0),
            ("anomaly_count", None, None, 1.0),
            ("recent_anomalies", at(0), "DE", 120.0),
        ],
    )

    main(["rebuild", *common_args])
    assert spark.table("cli_test.iot_window_stats").count() == 2

    main(
        [
            "retain",
            *warehouse_args,
            serving_arg,
            f"--archive={tmp_path}/old",
            "--cut-off=2024-01-01T00:10",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/old/iot_window_stats").count() == 1


def test_device_requests_are_published_or_rejected(spark, data_root, tmp_path):
    requests_path = f"{data_root}/sf0.001/device_requests.parquet"
    topic = f"{tmp_path}/topic"
    state = f"{tmp_path}/state"
    main(
        [
            "publish-devices",
            "--requests",
            requests_path,
            "--topic",
            topic,
            "--state",
            state,
            "--once",
        ]
    )
    published_df, rejected_df = (
        spark.read.parquet(path) for path in (f"{topic}/*", f"{state}/refused")
    )
    assert (
        published_df.count() + rejected_df.count()
        == spark.read.parquet(requests_path).count()
    )


def test_watch_command_detects_inactive_sensors(data_root, folder):
    topic_arg = f"--topic={data_root}/sf0.001/topic_messages.parquet"
    main(
        [
            "watch",
            "silence",
            topic_arg,
            f"--state={folder.path}",
            "--start=earliest",
            "--once",
        ]
    )
    inactivity_df = InactivityMonitor(folder).silences()
    assert_matches_reference_sql(
        inactivity_df, "stream_silent_sensors", data_root / "sf0.001"
    )


def test_run_command_applies_job_options(spark, data_root, capsys):
    main(
        [
            "run",
            "metric_filter",
            f"--data={data_root}/sf0.001",
            "--metric=humidity",
            "--show=1",
        ]
    )
    assert "humidity" in capsys.readouterr().out


def test_run_command_accepts_date_option_and_warns_on_untrained_model(spark, data_root):
    arguments = [
        f"--data={data_root}/sf0.001",
        "--set=learn_before=1990-01-01",
        "--show=1",
    ]
    with pytest.warns(UntrainedModelWarning):
        main(["run", "pm25_forecast", *arguments])


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["decode_records", "--metric=P1"],
        ["alert_risk", "--set=learn_before=x"],
    ],
)
def test_run_command_rejects_invalid_job_or_option(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data=anywhere"])


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert "Count all mirrored anomalies per region." in capsys.readouterr().out
