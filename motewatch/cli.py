"""Command-line interface. Arguments can also be read from a file: ``motewatch stream @site.args``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from motewatch import defaults, plans
from motewatch.analytics.dashboard import panels
from motewatch.folders import Folder
from motewatch.functions.times import Period, utc
from motewatch.maintenance.installation import initialize_warehouse
from motewatch.maintenance.rebuild import rebuild
from motewatch.maintenance.retention import RetentionManager
from motewatch.operators.alerts import AlertRule
from motewatch.operators.records import build_message_log
from motewatch.schemas import ANOMALIES, DEVICE_REQUEST, WINDOW_STATS
from motewatch.session import CATALOG_CONFIG_KEY, build_session, local_session
from motewatch.sinks.jdbc import JdbcMirror
from motewatch.sinks.serving import FolderMirror, Mirror
from motewatch.sinks.warehouse import WarehouseGeneration, Warehouse
from motewatch.sources.archive import stream_parquet
from motewatch.sources.landed import read_landed_snapshots
from motewatch.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic
from motewatch.streaming.application import Application
from motewatch.streaming.deduplication import Deduplicator
from motewatch.streaming.floods import HeavyHitterMonitor
from motewatch.streaming.publishers import device_publisher, snapshot_publisher
from motewatch.streaming.quarantine import Quarantine
from motewatch.streaming.runner import await_all, drain_to_parquet, start_batches
from motewatch.streaming.silence import InactivityMonitor

_TRIGGER_INTERVAL = timedelta(seconds=30)
_MONITORS = {
    "duplicates": Deduplicator,
    "floods": HeavyHitterMonitor,
    "quarantine": Quarantine,
    "silence": InactivityMonitor,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_ARG_SPEC = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_ARGUMENTS = {
    "job": {"help": "a name from `motewatch jobs`"},
    "monitor": {"choices": _MONITORS},
    "--data": {"required": True, "help": "folder of the archived tables"},
    "--set": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "a parameter of the job; times are ISO, lists comma-separated",
    },
    "--countries": {"help": "Parquet table of countries to install as the lookup"},
    "--output": {"help": "folder for what the job writes (default: scratch space)"},
    "--topic": {"required": True, "help": "kafka://HOST:PORT/NAME, or a folder"},
    "--topic-option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "option for the Kafka connector or the file source",
    },
    "--serving": {"required": True, "help": "JDBC URL of the mirror, or a folder"},
    "--serving-option": {**_KEY_VALUE_ARG_SPEC, "help": "JDBC connection property"},
    "--warehouse": {"required": True, "help": "folder of the stored result tables"},
    "--database": {
        "default": defaults.DATABASE,
        "help": "catalog database (default: %(default)s)",
    },
    "--checkpoints": {
        "help": "folder for the streams' checkpoints (default: in the warehouse)"
    },
    "--lookup": {
        "required": True,
        "help": "CSV with country_code, country_name and region",
    },
    "--landed": {
        "required": True,
        "help": "folder of saved feed responses, one per file",
    },
    "--requests": {
        "required": True,
        "help": "folder of logged device requests, as Parquet",
    },
    "--state": {
        "required": True,
        "help": "folder for this command's position and reports",
    },
    "--start": {
        "type": StartPosition,
        "choices": list(StartPosition),
        "default": StartPosition.LATEST,
    },
    "--threshold": {
        "type": float,
        "default": defaults.ALERT_THRESHOLD,
        "help": "PM2.5 limit",
    },
    "--max-clock-lead": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "metavar": "MINUTES",
        "help": "keep readings timed this long after their arrival out of the statistics",
    },
    "--archive": {"required": True, "help": "folder for the rows that expire"},
    "--cut-off": {
        "required": True,
        "type": utc,
        "help": "rows from before this time expire",
    },
    "--once": {"action": "store_true", "help": "work off what is there and end"},
    "--metric": {"choices": defaults.DASHBOARD_METRICS},
    "--period": {
        "type": utc,
        "nargs": 2,
        "metavar": ("FROM", "TO"),
        "help": "ISO times in UTC",
    },
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print unless the result is saved",
    },
}
_TOPIC_ARGS = ("--topic", "--topic-option")
_SERVING_ARGS = ("--serving", "--serving-option")
_WAREHOUSE_ARGS = ("--warehouse", "--database", "--checkpoints")
_RESULT_ARGS = (
    *_TOPIC_ARGS,
    "--lookup",
    *_WAREHOUSE_ARGS,
    *_SERVING_ARGS,
    "--threshold",
)
_JOB_ARGS = ("--metric", "--period", "--set")
_OUTPUT_ARGS = ("--save", "--show")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "motewatch", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--catalog", choices=("in-memory", "hive"), help="kind of table catalog"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, arguments in (
        ("jobs", _list_jobs, ()),
        ("run", _run_job, ("job", "--data", "--output", *_JOB_ARGS, *_OUTPUT_ARGS)),
        ("setup", _set_up, (*_WAREHOUSE_ARGS, "--countries")),
        ("publish", _publish, ("--landed", *_TOPIC_ARGS, "--state", "--once")),
        (
            "publish-devices",
            _publish_devices,
            ("--requests", *_TOPIC_ARGS, "--state", "--once"),
        ),
        ("replay", _replay, (*_TOPIC_ARGS, "--state", *_OUTPUT_ARGS)),
        (
            "stream",
            _run_streams,
            (*_RESULT_ARGS, "--start", "--max-clock-lead", "--once"),
        ),
        ("watch", _watch, ("monitor", *_TOPIC_ARGS, "--state", "--start", "--once")),
        ("rebuild", _rebuild, _RESULT_ARGS),
        (
            "retain",
            _apply_retention,
            (*_WAREHOUSE_ARGS, *_SERVING_ARGS, "--archive", "--cut-off"),
        ),
        (
            "dashboard",
            _show_dashboard,
            (*_SERVING_ARGS, "--metric", "--period", *_OUTPUT_ARGS),
        ),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, fail=subparser.error)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.command(args)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that run over the archived tables."""
    for group in plans.JOB_GROUPS:
        print(f"\n{group}")
        for name, job in plans.get_group_jobs(group).items():
            print(f"  {name:26}{job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job over the archived tables."""
    job = plans.get_all_jobs().get(args.job) or args.fail(
        f"there is no job called {args.job}"
    )
    period = args.period and Period(*args.period)
    cli_options = {"output_dir": args.output, "metric": args.metric, "period": period}
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported := {*job_kwargs, *dict(args.set)} - set(list(parameters)[2:]):
        args.fail(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    for name, text in args.set:
        try:
            job_kwargs[name] = _parse_job_parameter(parameters[name].default, text)
        except (TypeError, ValueError) as error:
            args.fail(f"{name}: {error}")
    _save_or_show(job(_create_session(args), args.data, **job_kwargs), args)


def _parse_job_parameter(default: object, text: str) -> object:
    """Parse a job parameter to the type of its default value."""
    if isinstance(default, datetime):
        return utc(text)
    if isinstance(default, Period):
        return Period(*map(utc, text.split(",")))
    if isinstance(default, tuple):
        return tuple(
            _parse_job_parameter(default[0], item) for item in text.split(",") if item
        )
    return text if default is None else type(default)(text)


def _set_up(args: argparse.Namespace) -> None:
    """Create the folders, register the result tables and install a lookup, keeping existing data."""
    spark = _create_session(args)
    countries = spark.read.parquet(args.countries) if args.countries else None
    if lookup_path := initialize_warehouse(_build_warehouse(spark, args), countries):
        print(f"--lookup={lookup_path}")


def _publish(args: argparse.Namespace) -> None:
    """Publish records from saved feed responses to the topic as new files arrive."""
    spark = _create_session(args)
    state = Folder(spark, args.state)
    snapshots = read_landed_snapshots(spark, args.landed, streaming=True)
    publish = snapshot_publisher(_build_topic(spark, args), state / "problems")
    await_all(
        start_batches(
            snapshots, publish, state / "checkpoint", _get_trigger_interval(args)
        )
    )


def _publish_devices(args: argparse.Namespace) -> None:
    """Publish payloads from logged device requests to the topic as new files arrive."""
    spark = _create_session(args)
    state = Folder(spark, args.state)
    requests = stream_parquet(Folder(spark, args.requests), DEVICE_REQUEST)
    publish = device_publisher(
        _build_topic(spark, args, defaults.DEVICE_TOPIC), state / "refused"
    )
    await_all(
        start_batches(
            requests, publish, state / "checkpoint", _get_trigger_interval(args)
        )
    )


def _replay(args: argparse.Namespace) -> None:
    """Log the topic's messages, starting from the last checkpoint or else the earliest offset."""
    spark = _create_session(args)
    state = Folder(spark, args.state)
    messages = _build_topic(spark, args).subscribe(
        state / "position", StartPosition.EARLIEST
    )
    _save_or_show(
        drain_to_parquet(
            build_message_log(messages), state / "log", state / "position"
        ),
        args,
    )


def _run_streams(args: argparse.Namespace) -> None:
    """Run the statistics and alert streams."""
    spark = _create_session(args)
    Application(
        topic=_build_topic(spark, args),
        lookup_path=args.lookup,
        warehouse=_build_warehouse(spark, args),
        mirror=_build_mirror(spark, args),
        start=args.start,
        live=not args.once,
        rule=AlertRule(threshold=args.threshold),
        max_clock_lead=args.max_clock_lead,
    ).run()


def _watch(args: argparse.Namespace) -> None:
    """Run a monitoring stream on the topic and write its results to the state folder."""
    spark = _create_session(args)
    state = Folder(spark, args.state)
    messages = _build_topic(spark, args).subscribe(state / "checkpoint", args.start)
    await_all(
        _MONITORS[args.monitor](state).start(messages, _get_trigger_interval(args))
    )


def _rebuild(args: argparse.Namespace) -> None:
    """Reset the result tables and backfill them from the whole topic. Stop the streams first."""
    spark = _create_session(args)
    warehouse = _build_warehouse(spark, args)
    rule = AlertRule(threshold=args.threshold)
    rebuild(
        _build_topic(spark, args),
        args.lookup,
        warehouse,
        _build_mirror(spark, args),
        rule,
    )


def _apply_retention(args: argparse.Namespace) -> None:
    """Archive expired results and compact the remaining batch files. Stop the streams first."""
    spark = _create_session(args)
    archive = WarehouseGeneration(Folder(spark, args.archive))
    RetentionManager(
        _build_warehouse(spark, args), _build_mirror(spark, args), archive
    ).apply(args.cut_off)


def _show_dashboard(args: argparse.Namespace) -> None:
    """Compute the dashboard panels from the serving mirror, by default for the last six hours."""
    mirror = _build_mirror(_create_session(args), args)
    default_period = Period.ending(datetime.now(UTC), defaults.DASHBOARD_RANGE)
    period = Period(*args.period) if args.period else default_period
    statistics, anomalies = (
        mirror.read(table, period) for table in (WINDOW_STATS, ANOMALIES)
    )
    _save_or_show(
        panels(statistics, anomalies, period, args.metric or defaults.PM25), args
    )


def _create_session(args: argparse.Namespace) -> SparkSession:
    conf = {CATALOG_CONFIG_KEY: args.catalog} if args.catalog else {}
    return local_session(args.local, conf) if args.local else build_session(conf)


def _get_trigger_interval(args: argparse.Namespace) -> timedelta | None:
    return None if args.once else _TRIGGER_INTERVAL


def _build_topic(
    spark: SparkSession, args: argparse.Namespace, name: str = defaults.FEED_TOPIC
) -> Topic:
    url = urlsplit(args.topic)
    options = dict(args.topic_option)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/") or name, options)
    return FolderTopic(Folder(spark, args.topic), name, options)


def _build_mirror(spark: SparkSession, args: argparse.Namespace) -> Mirror:
    if args.serving.startswith("jdbc:"):
        return JdbcMirror(spark, args.serving, dict(args.serving_option))
    return FolderMirror(Folder(spark, args.serving))


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    checkpoints = Folder(spark, args.checkpoints) if args.checkpoints else None
    return Warehouse(Folder(spark, args.warehouse), args.database, checkpoints)


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=40)
