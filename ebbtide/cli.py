"""Command-line interface. Run with ``python -m ebbtide``, or ``spark-submit ebbtide/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.instants import WEEK_MS
from ebbtide.models.fraud import train_and_score
from ebbtide.operators.profile import last_arrival_ms
from ebbtide.plans.daily import DailyAverages
from ebbtide.plans.history import TransactionHistory, ingest
from ebbtide.plans.restate import PublishedAverages
from ebbtide.plans.retention import RetainedHistory
from ebbtide.queries import get_query_catalog
from ebbtide.session import get_session
from ebbtide.sources.records import finite
from ebbtide.sources.saved_windows import extract_saved_entries
from ebbtide.sources.synthetic import CONTINUOUS_AMOUNTS, WHOLE_AMOUNTS, generate_stream
from ebbtide.sources.tables import (
    LOOKUP_SCHEMA,
    MESSAGE_SCHEMA,
    SCHEMAS,
    TRANSACTION_SCHEMA,
    read_stream,
)
from ebbtide.streaming.alerts import SpikeAlertJob, VelocityAlertJob
from ebbtide.streaming.averages import (
    AverageTableJob,
    EventTimeAverageJob,
    LatestAverageJob,
)
from ebbtide.streaming.bounded import BucketedAverageJob, DecayedAverageJob
from ebbtide.streaming.clock import on_wall_clock
from ebbtide.streaming.heavy_users import HeavyHittersJob
from ebbtide.streaming.lookups import LookupJob, union_with_lookups
from ebbtide.streaming.printing import GlobalAverageJob, KeyedAverageJob
from ebbtide.streaming.progress import ProgressJob
from ebbtide.streaming.repeats import DedupAverageJob, MessageAverageJob
from ebbtide.streaming.retraction import RetractingAverageJob, union_with_verdicts
from ebbtide.streaming.scoring import FraudScoringJob
from ebbtide.streaming.timers import UserSessionsJob, TimerExpiryJob
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS

_PRINT_DEFAULTS = {"transcript": False, "console": False, "plain_text": False}
# Maps each streaming job name to its class and its CLI arguments with their defaults (None means required).
_STREAMING_JOBS = {
    "keyed": (KeyedAverageJob, {"ttl_ms": PER_USER_TTL_MS, **_PRINT_DEFAULTS}),
    "global": (GlobalAverageJob, {"ttl_ms": ALL_USER_TTL_MS, **_PRINT_DEFAULTS}),
    "table": (AverageTableJob, {"ttl_ms": WEEK_MS}),
    "latest": (LatestAverageJob, {"ttl_ms": PER_USER_TTL_MS}),
    "messages": (MessageAverageJob, {"ttl_ms": PER_USER_TTL_MS}),
    "dedup": (DedupAverageJob, {"ttl_ms": WEEK_MS}),
    "event-time": (EventTimeAverageJob, {"ttl_ms": PER_USER_TTL_MS}),
    "bucketed": (BucketedAverageJob, {"ttl_ms": WEEK_MS}),
    "decayed": (DecayedAverageJob, {"half_life_ms": WEEK_MS}),
    "timers": (TimerExpiryJob, {"ttl_ms": PER_USER_TTL_MS}),
    "spells": (UserSessionsJob, {"ttl_ms": PER_USER_TTL_MS}),
    "lookups": (LookupJob, {"ttl_ms": PER_USER_TTL_MS}),
    "retract": (RetractingAverageJob, {"ttl_ms": WEEK_MS}),
    "spikes": (SpikeAlertJob, {"ttl_ms": WEEK_MS}),
    "velocity": (VelocityAlertJob, {"ttl_ms": PER_USER_TTL_MS}),
    "fraud": (FraudScoringJob, {"model_path": None}),
    "progress": (ProgressJob, {}),
    "heavy-users": (HeavyHittersJob, {}),
}
_DEMO_TRAFFIC = {"keyed": WHOLE_AMOUNTS, "global": CONTINUOUS_AMOUNTS}
_BUFFERING_JOBS = ("event-time", "timers", "lookups", "retract")
_FLAG_HELP = {
    "transcript": "write the lines in print order, and number them in a table",
    "console": "like --transcript, and show every line on standard output",
    "plain_text": "don't compress the lines of large batches",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and validate the options, then start Spark and run the command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        "input" in options
        and options.input
        and PurePosixPath(options.output).is_relative_to(options.input)
    ):
        parser.error(
            "--output must not lie inside --input, or the job would read its own results"
        )
    options.run(get_session(f"ebbtide {options.command}"), options)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, arg_defaults = _STREAMING_JOBS[options.job]
    job = job_class(
        spark, options.output, **{name: getattr(options, name) for name in arg_defaults}
    )
    job.clamp_arrivals = options.clamp_arrivals
    if options.saved_windows:
        job.seed(extract_saved_entries(spark.read.parquet(options.saved_windows)))
    stream = _input_stream(spark, options, job.input_schema)
    if options.once or options.finish:
        job.catch_up(stream)
    else:
        with _stop_on_signal() as stop_event:
            job.run(stream, options.interval, until=stop_event.is_set)
    if options.finish:
        job.finish()


def _input_stream(
    spark: SparkSession, options: argparse.Namespace, schema: str
) -> DataFrame:
    if options.demo:
        stream = generate_stream(spark, _DEMO_TRAFFIC[options.job])
    else:
        stream = read_stream(
            spark, options.input, schema, options.format, options.files_per_batch
        )
    if options.requests:
        stream = union_with_lookups(
            stream, read_stream(spark, options.requests, LOOKUP_SCHEMA, options.format)
        )
    if options.verdicts:
        stream = union_with_verdicts(
            stream,
            read_stream(
                spark, options.verdicts, SCHEMAS["fraud_labels"], options.format
            ),
        )
    return on_wall_clock(stream) if options.wall_clock else stream


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_load_day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one day of transactions into a day-partitioned table of averages."""
    DailyAverages(spark, options.output, options.ttl_ms).load_day(
        _read_parquet(spark, options.input), options.day
    )


def _run_purge_day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add one day of transactions to a history table, and roll up the expired ones into daily totals."""
    RetainedHistory(spark, options.output, options.ttl_days).run_day(
        _read_parquet(spark, options.input), options.day
    )


def _run_restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new transactions into a table of event-time averages, or publish the table if it does not exist."""
    table = PublishedAverages(spark, options.output, options.ttl_ms)
    df = finite(_read_parquet(spark, options.input))
    if table.exists():
        print(
            json.dumps(dict(table.merge(df).groupBy("change_kind").count().collect()))
        )
    else:
        table.publish(df)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse raw messages into a transaction table and a quarantine table."""
    ingest(_read_parquet(spark, options.input, MESSAGE_SCHEMA), options.output)


def _run_merge_messages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert new and re-sent messages into a history table."""
    history = TransactionHistory(spark, options.output)
    if options.start_from and not history.exists():
        history.load(_read_parquet(spark, options.start_from))
    history.merge(_read_parquet(spark, options.input, MESSAGE_SCHEMA))


def _run_train_fraud(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a fraud model, and print its metrics on a holdout set of the latest transactions."""
    df = finite(_read_parquet(spark, options.input))
    labels_df = _read_parquet(spark, options.verdicts, SCHEMAS["fraud_labels"])
    evaluation = train_and_score(
        df, labels_df, last_arrival_ms(df) - options.holdout_ms, options.output
    )
    print(json.dumps(evaluation.quality))


def _read_parquet(
    spark: SparkSession, path: str, schema: str = TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = get_query_catalog()[options.query](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbtide", description="Rolling time-to-live analytics on transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    stream_parser = subparsers.add_parser("stream", help="Run a streaming job.")
    job_subparsers = stream_parser.add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, (job_class, arg_defaults) in _STREAMING_JOBS.items():
        _add_stream_options(
            job_subparsers.add_parser(name, help=_docstring_summary(job_class)),
            name,
            arg_defaults,
        )

    def add_batch_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=_docstring_summary(handler))
        command_parser.add_argument(
            "--input", required=True, type=_path_arg, help="a Parquet table"
        )
        command_parser.add_argument(
            "--output",
            required=True,
            type=_path_arg,
            help="the folder for what the job writes",
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    duration_kwargs = {
        "type": _positive_int,
        "default": WEEK_MS,
        "help": "default: %(default)s",
    }
    date_kwargs = {
        "type": date.fromisoformat,
        "help": "the UTC date of arrival, as YYYY-MM-DD",
    }
    load_day_parser = add_batch_command("load-day", _run_load_day)
    load_day_parser.add_argument("day", **date_kwargs)
    load_day_parser.add_argument("--ttl-ms", **duration_kwargs)
    purge_day_parser = add_batch_command("purge-day", _run_purge_day)
    purge_day_parser.add_argument("day", **date_kwargs)
    purge_day_parser.add_argument(
        "--ttl-days", type=_positive_int, default=7, help="default: %(default)s"
    )
    add_batch_command("restate", _run_restate).add_argument(
        "--ttl-ms", **duration_kwargs
    )
    add_batch_command("ingest", _run_ingest)
    merge_parser = add_batch_command("merge-messages", _run_merge_messages)
    merge_parser.add_argument(
        "--start-from",
        type=_path_arg,
        help="the transactions with which a new history starts",
    )
    train_parser = add_batch_command("train-fraud", _run_train_fraud)
    train_parser.add_argument(
        "--verdicts",
        required=True,
        type=_path_arg,
        help="a Parquet table of fraud verdicts",
    )
    train_parser.add_argument("--holdout-ms", **duration_kwargs)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query_fn in get_query_catalog().items():
        subparser = query_subparsers.add_parser(name, help=_docstring_summary(query_fn))
        subparser.add_argument(
            "--tables",
            required=True,
            type=_path_arg,
            help="the folder with <table>.parquet",
        )
        subparser.add_argument(
            "--output",
            type=_path_arg,
            help="a new Parquet folder; without it, some rows are shown",
        )
        subparser.set_defaults(run=_run_query)
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, job_name: str, arg_defaults: dict[str, int | None]
) -> None:
    parser.set_defaults(
        run=_run_stream,
        demo=False,
        wall_clock=False,
        finish=False,
        clamp_arrivals=False,
    )
    parser.set_defaults(saved_windows=None, requests=None, verdicts=None)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input",
        type=_path_arg,
        help="a folder in which input files land in arrival order",
    )
    parser.add_argument(
        "--output",
        required=True,
        type=_path_arg,
        help="the job's folder; reuse it to restart the job",
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json", "csv")
    )
    parser.add_argument(
        "--files-per-batch",
        type=_positive_int,
        help="the most input files in one micro-batch",
    )
    parser.add_argument(
        "--interval", default="1 second", help="the time between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="process the input that is there, then stop"
    )
    for name, default in arg_defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if default is None:
            parser.add_argument(flag, type=_path_arg, required=True)
        elif name in _FLAG_HELP:
            parser.add_argument(flag, action="store_true", help=_FLAG_HELP[name])
        else:
            parser.add_argument(
                flag, type=_positive_int, default=default, help="default: %(default)s"
            )
    if job_name != "heavy-users":
        clamp_help = "instead of failing, let rows from before the job's clock arrive at it, and record them"
        parser.add_argument("--clamp-arrivals", action="store_true", help=clamp_help)
    if job_name in _DEMO_TRAFFIC:
        source_group.add_argument(
            "--demo", action="store_true", help="generate the input"
        )
        parser.add_argument(
            "--wall-clock",
            action="store_true",
            help="use the machine's clock instead of arrival_ms",
        )
    if job_name in _BUFFERING_JOBS:
        parser.add_argument(
            "--finish",
            action="store_true",
            help="like --once, then emit all that waits, for good",
        )
    if job_name == "table":
        parser.add_argument(
            "--saved-windows",
            type=_path_arg,
            help="a Parquet table of saved windows to start from",
        )
    if job_name == "lookups":
        parser.add_argument(
            "--requests",
            required=True,
            type=_path_arg,
            help="a folder in which requests land",
        )
    if job_name == "retract":
        parser.add_argument(
            "--verdicts",
            required=True,
            type=_path_arg,
            help="a folder in which verdicts land in order",
        )


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "").replace("%", "%%")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"must be a positive whole number, not {text!r}"
        )
    return int(text)


def _path_arg(text: str) -> str:
    if not text.strip("/ "):
        raise argparse.ArgumentTypeError("must name a folder")
    return text
