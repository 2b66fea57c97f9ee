"""Command-line interface for running service modes, named jobs and SQL queries, and importing or exporting tables."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalstream.catalog import JOBS
from vitalstream.operators.messages import status_text
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.session import build_session
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.connectors import Database, KafkaConnector
from vitalstream.sources.reading_store import ReadingStore
from vitalstream.sources.workspace import Workspace
from vitalstream.sql_views import register_views
from vitalstream.streaming.relay import forward_table
from vitalstream.streaming.runner import Pace, StopStream


class Mode(NamedTuple):
    """A job and the function that summarizes its result for display."""

    job: Callable[..., DataFrame]
    summary: Callable[[DataFrame], DataFrame] = lambda df: df


def _count_by(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(column).count().orderBy(column)


MODES = {
    "full": Mode(JOBS["publish_and_ingest_run"]),
    "producer": Mode(JOBS["publish_readings"], _count_by("partition_no")),
    "consumer": Mode(JOBS["ingest_readings_stream"], _count_by("route")),
    "dlq-retry": Mode(JOBS["dlq_retry"], _count_by("outcome")),
    "quality-report": Mode(JOBS["quality_status_report"], status_text),
}

# Maps each optional job parameter to its CLI flag, argument type and help text.
_JOB_OPTIONS = {
    "out_dir": (
        "--out",
        str,
        "folder of the output tables; a new one in spark.checkpoint.dir by default",
    ),
    "progress_dir": (
        "--progress",
        str,
        "folder of the stream's progress; inside the output folder by default",
    ),
    "model_dir": ("--model", str, "output folder of the run whose model is to be used"),
    "max_messages": ("--max-messages", int, "stop after this many new messages"),
    "customer_id": ("--customer", str, "only this customer"),
    "count": ("--count", int, "how many of the top or newest rows"),
    "as_of": (
        "--as-of",
        datetime.fromisoformat,
        "the time to take as now, UTC unless it has a zone",
    ),
    "since": (
        "--since",
        datetime.fromisoformat,
        "the earliest time to include, UTC unless it has a zone",
    ),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="the saved format",
    )


def _add_pacing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep looking for input at this interval",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="FILES",
        help="work off a backlog in steps",
    )
    parser.add_argument(
        "--rows-per-step",
        type=int,
        metavar="ROWS",
        help="the same, for streams that need time order",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, giving each subcommand only the options it supports."""
    parser = argparse.ArgumentParser(prog="vitalstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source or handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler, set=[])
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the data folder"
        )
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.add_argument(
            "--log-level", choices=("DEBUG", "INFO", "WARNING", "ERROR"), default="INFO"
        )
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        return subparser

    for name, mode in (MODES | {name: Mode(job) for name, job in JOBS.items()}).items():
        subparser = add_command(name, _run_job, mode.job)
        subparser.set_defaults(mode=mode)
        parameters = inspect.signature(mode.job).parameters
        for parameter, (option, arg_type, help_text) in _JOB_OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument(
                    option, dest=parameter, type=arg_type, help=help_text
                )
        if "settings" in parameters:
            _add_key_value_option(
                subparser, "--set", "a threshold, such as low_rate=45"
            )
        if "pace" in parameters:
            _add_pacing_options(subparser)
        if "kafka" in parameters:
            subparser.add_argument(
                "--kafka", metavar="SERVERS", help="use the topic on this Kafka cluster"
            )
            _add_key_value_option(subparser, "--option", "an option of the connector")
        _add_result_options(subparser)

    subparser = add_command("sql", _run_sql)
    subparser.add_argument("query")
    _add_result_options(subparser)

    subparser = add_command("relay", _run_relay)
    subparser.add_argument("table", choices=TABLE_SCHEMAS)
    sink_group = subparser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--kafka", metavar="SERVERS")
    sink_group.add_argument("--jdbc", metavar="URL")
    subparser.add_argument(
        "--to", required=True, help="the topic or the database table"
    )
    subparser.add_argument(
        "--progress",
        required=True,
        metavar="FOLDER",
        help="where to record what has been sent",
    )
    _add_key_value_option(subparser, "--option", "an option of the connector")
    _add_pacing_options(subparser)

    subparser = add_command("import", _run_import)
    subparser.add_argument("table", choices=TABLE_SCHEMAS)
    subparser.add_argument("--jdbc", required=True, metavar="URL")
    subparser.add_argument(
        "--source",
        required=True,
        help="the database table, or a query in parentheses with an alias",
    )
    subparser.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="an integer column by which to read in parallel",
    )
    _add_key_value_option(subparser, "--option", "an option of the connector")
    return parser


@contextmanager
def _pace_with_graceful_shutdown(options: argparse.Namespace) -> Iterator[Pace]:
    """Yield the stream options. Within the context, SIGINT and SIGTERM stop the stream after the current batch."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield Pace(
            options.files_per_batch, options.follow, stop_event, options.rows_per_step
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _output_result(
    result_df: DataFrame, summary_df: DataFrame, options: argparse.Namespace
) -> None:
    if options.save:
        result_df.write.save(options.save, options.format, header=True)
    elif summary_df.columns == ["text"]:
        print(*(row.text for row in summary_df.take(options.show)), sep="\n")
    else:
        summary_df.show(options.show, truncate=80)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job, summarize = options.mode
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name, None)) is not None
    }
    if "settings" in parameters:
        job_kwargs["settings"] = options.settings
    if "kafka" in parameters and options.kafka:
        job_kwargs["kafka"] = KafkaConnector(options.kafka, dict(options.option))
    if "pace" in parameters:
        with _pace_with_graceful_shutdown(options) as stream_options:
            result_df = job(spark, options.data, pace=stream_options, **job_kwargs)
    else:
        result_df = job(spark, options.data, **job_kwargs)
    _output_result(result_df, summarize(result_df), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and the views latest_readings, hourly_avg_heart_rate and customer_summary."""
    register_views(spark, options.data)
    result_df = spark.sql(options.query)
    _output_result(result_df, result_df, options)


def _run_relay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send a table's new rows to a Kafka topic or a database table."""
    connector_options = dict(options.option)
    sink = (
        KafkaConnector(options.kafka, connector_options)
        if options.kafka
        else Database(options.jdbc, connector_options)
    )
    with _pace_with_graceful_shutdown(options) as stream_options:
        forward_table(
            spark,
            options.data,
            options.table,
            sink,
            options.to,
            options.progress,
            stream_options,
        )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table from a database into the data directory, unless it has already been imported."""
    source_df = Database(options.jdbc, dict(options.option)).read(
        spark, options.source, options.table, options.split_by
    )
    workspace = Workspace(spark, options.data)
    is_readings = options.table == "stored_readings"
    (
        ReadingStore(workspace).readings
        if is_readings
        else workspace.appended(options.table)
    ).append(source_df, "imported")


def _set_up_logging(level: str) -> None:
    def is_not_stop_stream(record: logging.LogRecord) -> bool:
        return not (record.exc_info and record.exc_info[0] is StopStream)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitalstream").setLevel(level)
    logging.getLogger("py4j.clientserver").addFilter(is_not_stop_stream)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Thresholds passed with ``--set`` override ``VITALSTREAM_*`` environment variables."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        options.settings = DEFAULTS.overridden(
            Settings.named_in(os.environ) | dict(options.set)
        )
    except ValueError as error:
        parser.error(str(error))
    _set_up_logging(options.log_level)
    try:
        options.run(build_session(options.master, dict(options.conf)), options)
    except AnalysisException as error:
        parser.exit(1, f"vitalstream: {error.getMessage()}\n")
