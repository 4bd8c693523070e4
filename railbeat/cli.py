"""Command-line interface to list and run jobs, ingest a topic into a store, and monitor it."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from railbeat.model import SUBWAY_SUFFIXES
from railbeat.parameters import GapCheckConfig
from railbeat.plans.catalog import jobs
from railbeat.reports.schedule import CheckIntervals
from railbeat.session import cluster_session, local_session
from railbeat.sources.inputs import batch_bytes
from railbeat.sources.topic import (
    read_folder_stream,
    read_kafka_stream,
    build_producer_options,
    to_kafka,
)
from railbeat.store import Store
from railbeat.streaming.checks import StoreMonitor, read_clock_stream
from railbeat.streaming.ingest import Ingest
from railbeat.streaming.jobs import AppendSinkJob

# Report and check settings, as name -> (type, help text).
_SETTINGS = {
    "lookback_min": (int, "minutes to look back"),
    "threshold_min": (int, "minutes after which the store counts as stale"),
    "z_limit": (float, "z-score from which a headway raises an alert"),
    "gap_factor": (
        float,
        "multiple of the rolling mean from which a headway raises an alert",
    ),
    "top_n": (int, "number of busiest pairs to watch"),
    "stations": (str, "comma-separated stations to look at"),
    "routes": (str, "comma-separated routes to look at"),
    "summary_min": (int, "minutes that an overview's summary looks back"),
    "retention_min": (int, "minutes for which departures stay live"),
    "freshness_sec": (int, "seconds between freshness checks"),
    "gap_sec": (int, "seconds between gap checks"),
}


def _options_to_kwargs(
    options: argparse.Namespace, accepted_params: Collection[str]
) -> dict[str, object]:
    """Convert the supplied CLI options to kwargs for a callable that takes `accepted_params`."""
    values = {
        name: getattr(options, name, None)
        for name in (*_SETTINGS, "out", "now", "batches")
    }
    kwargs = {name: value for name, value in values.items() if value is not None}
    for parameter, config_cls in (
        ("check", GapCheckConfig),
        ("cadence", CheckIntervals),
    ):
        if parameter in accepted_params:
            field_names = [
                field.name for field in fields(config_cls) if field.name in kwargs
            ]
            kwargs[parameter] = config_cls(
                **{name: kwargs.pop(name) for name in field_names}
            )
    if "now" in accepted_params:
        kwargs.setdefault("now", int(time.time()))
    if "clocks" in accepted_params:
        kwargs["clocks"] = [kwargs.pop("now", int(time.time()))]
    if unsupported := sorted(set(kwargs) - set(accepted_params)):
        raise ValueError(f"this job does not take {', '.join(unsupported)}")
    return kwargs


def _create_session(options: argparse.Namespace) -> SparkSession:
    return local_session(options.local) if options.local else cluster_session()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    kwargs = _options_to_kwargs(options, inspect.signature(job).parameters)
    result = job(_create_session(options), options.data, **kwargs)
    if options.save:
        result.write.save(options.save, options.format)
    else:
        result.show(truncate=False)


def _run_relay(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = AppendSinkJob(
        spark, options.path, to_kafka, "kafka", build_producer_options(*options.kafka)
    )
    job.start(
        read_folder_stream(spark, options.folder), options.every
    ).awaitTermination()


def _run_ingest(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if options.kafka:
        rate_limit = {"maxOffsetsPerTrigger": options.batch_records}
        stream = read_kafka_stream(spark, *options.kafka, rate_limit)
    else:
        rate_limit = {"maxBytesPerTrigger": options.batch_bytes or batch_bytes(spark)}
        stream = read_folder_stream(spark, options.folder, rate_limit)
    job = Ingest(spark, options.store, options.checkpoint, options.suffixes)
    job.start(stream, options.every).awaitTermination()


def _run_monitor(options: argparse.Namespace) -> None:
    kwargs = _options_to_kwargs(options, ["check", "threshold_min", "cadence"])
    spark = _create_session(options)
    job = StoreMonitor(spark, options.path, Store(spark, options.store), **kwargs)
    job.start(read_clock_stream(spark), options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    settings_parser = argparse.ArgumentParser(add_help=False)
    for name, (arg_type, help_text) in _SETTINGS.items():
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )

    parser = argparse.ArgumentParser(prog="railbeat", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", help="run one job", parents=[session_parser, settings_parser]
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data", help="folder of the input tables")
    run.add_argument("--out", help="folder for the tables that the job keeps")
    run.add_argument(
        "--now", type=int, help="epoch second to report at (default: the present)"
    )
    run.add_argument(
        "--batches", type=int, help="micro-batches in which to replay the input"
    )
    run.add_argument(
        "--save", help="new folder for the result (default: show its first rows)"
    )
    run.add_argument("--format", default="parquet", help="format of the saved result")
    run.set_defaults(command=_run)

    kafka_kwargs = {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "a Kafka topic",
    }
    interval_help = 'keep running at this interval, such as "30 seconds" (default: end when caught up)'

    relay = commands.add_parser(
        "relay", help="send published messages to Kafka", parents=[session_parser]
    )
    relay.add_argument("folder", help="the topic folder that publish_snapshots writes")
    relay.add_argument("path", help="folder for the checkpoint")
    relay.add_argument("--kafka", required=True, **kafka_kwargs)
    relay.add_argument("--every", help=interval_help)
    relay.set_defaults(command=_run_relay)

    ingest = commands.add_parser(
        "ingest", help="fill a store from a topic", parents=[session_parser]
    )
    ingest.add_argument("store", help="folder of the store")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", **kafka_kwargs)
    source.add_argument(
        "--folder", help="a folder in which Parquet files of messages appear"
    )
    ingest.add_argument(
        "--checkpoint", help="checkpoint folder (default: inside the store)"
    )
    ingest.add_argument(
        "--suffixes",
        nargs="+",
        default=SUBWAY_SUFFIXES,
        help="endings of routes to keep",
    )
    ingest.add_argument(
        "--batch-bytes", type=int, help="most bytes of files in one micro-batch"
    )
    ingest.add_argument(
        "--batch-records", type=int, default=10**6, help="likewise, for Kafka"
    )
    ingest.add_argument("--every", help=interval_help)
    ingest.set_defaults(command=_run_ingest)

    monitor = commands.add_parser(
        "monitor", help="watch over a store", parents=[session_parser, settings_parser]
    )
    monitor.add_argument("store", help="folder of the store")
    monitor.add_argument("path", help="folder for the alerts table and the checkpoint")
    monitor.add_argument(
        "--every", default="10 seconds", help="how often to look at the clock"
    )
    monitor.set_defaults(command=_run_monitor)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))
