"""The command line: run live summaries and reports, publish or record topics, run a job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tillwatch.config import Config, ConfigError
from tillwatch.events import KINDS
from tillwatch.functions.times import MINUTE
from tillwatch.maintenance import compact
from tillwatch.operators.summaries import SUMMARIES
from tillwatch.plans import all_jobs
from tillwatch.session import build_session
from tillwatch.sinks.database import Database
from tillwatch.sinks.upsert import find_obsolete_folders
from tillwatch.sources.tables import read_table, table_path
from tillwatch.sources.topics import RecordedTopic
from tillwatch.streaming.jobs import run_jobs
from tillwatch.streaming.progress import ProgressLogger
from tillwatch.streaming.publishing import publish, record
from tillwatch.streaming.reports import LIVE_REPORTS
from tillwatch.streaming.summaries import set_up_tables

_KINDS = {kind.name: kind for kind in KINDS}
_SUMMARIES = {summary.kind.name: summary for summary in SUMMARIES}
_PARSERS_BY_TYPE = {
    bool: json.loads,
    dict: json.loads,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("config")
    run_parser.add_argument(
        "--only", choices=_SUMMARIES, help="run one of the two jobs"
    )
    run_parser.add_argument(
        "--backlog", action="store_true", help="end when the backlog is done"
    )

    report_kwargs = {
        "choices": LIVE_REPORTS,
        "metavar": "REPORT",
        "help": ", ".join(LIVE_REPORTS),
    }
    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("config")
    watch_parser.add_argument("reports", nargs="+", **report_kwargs)
    watch_parser.add_argument(
        "--backlog", action="store_true", help="end when the backlog is done"
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("config")
    show_parser.add_argument("report", **report_kwargs)
    show_parser.add_argument("--rows", type=int, default=20, help="rows to print")

    setup_parser = add_command("setup", _setup)
    setup_parser.add_argument("config")
    setup_parser.add_argument(
        "--reset", action="store_true", help="replace both tables with empty ones"
    )

    add_command("compact", _compact).add_argument("config")
    add_command("obsolete", _obsolete).add_argument("folder")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("config")
    publish_parser.add_argument("kind", choices=_KINDS)
    publish_parser.add_argument("data_dir")

    record_parser = add_command("record", _record)
    record_parser.add_argument("config")
    record_parser.add_argument("kind", choices=_KINDS)
    record_parser.add_argument("data_dir")
    record_parser.add_argument(
        "--backlog", action="store_true", help="end when the backlog is done"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument("name", help="one of those that 'list' shows")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--out-dir", help="where the job keeps its own tables and checkpoints"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as cutoff=2024-05-01; lengths of time are in minutes",
    )
    job_parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    job_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )

    add_command("list", _list)
    add_command("describe", _describe).add_argument(
        "name", help="one of those that 'list' shows"
    )
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """Yield a SparkSession that logs streaming progress. An existing session is left running."""
    was_active = SparkSession.getActiveSession() is not None
    spark = build_session()
    listener = ProgressLogger()
    if not was_active:
        spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    spark.streams.addListener(listener)
    try:
        yield spark
    finally:
        if was_active:
            spark.streams.removeListener(listener)
        else:
            # Stopping flushes pending progress events while Python can still receive them.
            spark.stop()


def _run(arguments: argparse.Namespace) -> None:
    """Run the live order and activity summaries."""
    summaries = [_SUMMARIES[arguments.only]] if arguments.only else SUMMARIES
    live_summaries = Config.load(arguments.config).live_summaries(summaries)
    with _spark_session() as spark:
        live_summaries.run(spark, until_stopped=not arguments.backlog)


def _watch(arguments: argparse.Namespace) -> None:
    """Run the streaming jobs for the given live reports concurrently."""
    config = Config.load(arguments.config)
    with _spark_session() as spark:
        jobs = [
            config.live_report(spark, name).job
            for name in sorted(set(arguments.reports))
        ]
        run_jobs(spark, jobs, until_stopped=not arguments.backlog)


def _show(arguments: argparse.Namespace) -> None:
    """Print the current contents of a live report."""
    config = Config.load(arguments.config)
    with _spark_session() as spark:
        config.live_report(spark, arguments.report).read().show(
            arguments.rows, truncate=False
        )


def _setup(arguments: argparse.Namespace) -> None:
    """Create the summary tables if they do not exist."""
    tables = Config.load(arguments.config).summary_tables()
    with _spark_session() as spark:
        set_up_tables(
            [tables.log(spark, summary) for summary in SUMMARIES], arguments.reset
        )


def _compact(arguments: argparse.Namespace) -> None:
    """Compact file-based summary tables to their latest revisions; stop the jobs first."""
    tables = Config.load(arguments.config).summary_tables()
    if isinstance(tables.target, Database):
        raise ConfigError("only tables in a folder can be compacted")
    with _spark_session() as spark:
        for summary in SUMMARIES:
            compact(summary, tables.log(spark, summary))


def _obsolete(arguments: argparse.Namespace) -> None:
    """List folders no longer used by any table, for manual cleanup."""
    with _spark_session() as spark:
        for path in find_obsolete_folders(spark, arguments.folder):
            print(path)


def _publish(arguments: argparse.Namespace) -> None:
    """Publish a table of archived events to its topic."""
    kind = _KINDS[arguments.kind]
    topic = Config.load(arguments.config).topic(kind)
    if isinstance(topic, RecordedTopic):
        raise ConfigError(
            "recordings cannot be published to; give [topics] brokers or a folder"
        )
    with _spark_session() as spark:
        publish(
            read_table(spark, arguments.data_dir, f"{kind.name}_events"), kind, topic
        )


def _record(arguments: argparse.Namespace) -> None:
    """Ingest a topic's raw messages into a data directory for the built-in jobs to read."""
    config = Config.load(arguments.config)
    name = f"{arguments.kind}_messages"
    topic = config.topic(_KINDS[arguments.kind])
    checkpoint = f"{config.checkpoints()}/{name}"
    with _spark_session() as spark:
        path = table_path(arguments.data_dir, name)
        record(spark, topic, path, checkpoint, until_stopped=not arguments.backlog)


def _job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on the tables in a data directory."""
    job = _find_job(arguments.name)
    out_dir_option = [f"out_dir={arguments.out_dir}"] if arguments.out_dir else []
    options = _parse_job_options(job, [*out_dir_option, *arguments.set])
    with _spark_session() as spark:
        result = job(spark, arguments.data_dir, **options)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(arguments.rows, truncate=False)


def _find_job(name: str) -> Callable:
    job = all_jobs().get(name)
    if job is None:
        raise ConfigError(f"there is no job {name}; see 'tillwatch list'")
    return job


def _get_optional_parameters(job: Callable) -> dict[str, object]:
    _spark, _data_dir, *optional = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in optional}


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into optional job parameters, inferring types from defaults."""
    defaults = _get_optional_parameters(job)
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ConfigError(
                f"{job.__name__} has no parameter {name}; it has {valid_names}"
            )
        try:
            options[name] = _PARSERS_BY_TYPE.get(type(defaults[name]), str)(raw_value)
        except ValueError as error:
            raise ConfigError(f"{name}: {error}") from error
    return options


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:<35}{job.__doc__.splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    """Describe a built-in job and its parameters."""
    job = _find_job(arguments.name)
    print(inspect.getdoc(job))
    if defaults := _get_optional_parameters(job):
        print("\nParameters and their defaults:")
    for name, default in defaults.items():
        formatted = (
            f"{default / MINUTE:g} (minutes)"
            if isinstance(default, timedelta)
            else default
        )
        print(f"  {name} = {formatted}")
