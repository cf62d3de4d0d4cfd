"""Command-line interface. Run ``python -m kerbflow`` or ``spark-submit kerbflow/__main__.py``."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.box import Box
from kerbflow.commands import LOADS, STREAMS, Command, Tables
from kerbflow.loads.imports import import_exports
from kerbflow.plans.catalogue import QUERIES
from kerbflow.schema import BOXES, EXPORT_LINES, MESSAGES
from kerbflow.session import build_session
from kerbflow.sinks.listeners import CassandraBatchWriter, print_batch
from kerbflow.sources.tables import BATCH_BYTES, stream_parquet
from kerbflow.sources.topics import DEFAULT_TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from kerbflow.streaming.feed import start_feed, start_file_feed
from kerbflow.streaming.monitors import (
    MonitorOptions,
    area_results,
    read_results,
    start_area_monitor,
    start_vehicle_monitor,
    vehicle_results,
)
from kerbflow.streaming.progress import ProgressLogListener
from kerbflow.workspace import claim_folder

_MONITOR_RESULTS = {"area-monitor": area_results, "vehicle-monitor": vehicle_results}
_REPEATABLE_ARG = {"action": "append", "default": []}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Invalid arguments exit with status 2 before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:36}{query.__doc__.splitlines()[0]}")
        return
    try:
        if args.box is not None:
            Box.of(args.box)
        if args.command in _MONITOR_RESULTS:
            args.options = _build_monitor_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    spark = spark or build_session(f"kerbflow {args.command}")
    listener = ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        args.run(spark, args)
    finally:
        spark.streams.removeListener(listener)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    import_exports(spark, args.files, args.lines)


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_args = _build_topic(args), args.folder, args.interval
    if args.csv:
        start_file_feed(spark, args.csv, *feed_args, args.batch_bytes).wait()
    else:
        start_feed(
            stream_parquet(spark, args.lines, EXPORT_LINES, args.batch_bytes),
            *feed_args,
        ).wait()


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    args.start(spark, _build_topic(args), args.folder, args.box, args.options).wait()


def _show_results(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = read_results(spark, _MONITOR_RESULTS[args.monitor](), args.folder)
    for name, df in tables.items():
        print(name)
        df.orderBy(df.window_start.desc()).show(args.rows, truncate=False)
    _export_tables(tables, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    area_kwargs = _get_area_kwargs(spark, args)
    claim_folder(spark, args.folder, f"{args.name}, box {area_kwargs.get('box')}")
    if args.job.reads == MESSAGES:
        df = _build_topic(args).subscribe(spark, args.folder)
    else:
        df = stream_parquet(spark, args.input, args.job.reads, args.batch_bytes)
    job = args.job.run(df, folder=args.folder, interval=args.interval, **area_kwargs)
    _export_tables(
        {name: read() for name, read in job.wait().results.items()}, args.output
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    df = spark.read.schema(args.job.reads).parquet(args.input)
    _export_tables(
        args.job.run(df, folder=args.folder, **_get_area_kwargs(spark, args)),
        args.output,
    )


def _export_tables(tables: Tables, output_path: str | None) -> None:
    if output_path:
        for name, df in tables.items():
            df.write.parquet(f"{output_path}/{name}")


def _get_area_kwargs(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, Box | DataFrame]:
    if args.job.needs == "box":
        return {"box": Box.of(args.box)}
    if args.job.needs == "boxes":
        return {"boxes": spark.read.schema(BOXES).parquet(args.boxes)}
    return {}


def _build_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic_folder, args.batch_bytes)


def _build_monitor_options(args: argparse.Namespace) -> MonitorOptions:
    listeners = [print_batch] if args.print else []
    if args.cassandra_keyspace:
        columns = {result: selected for result, *selected in args.cassandra_columns}
        tables = dict(args.cassandra_table)
        server = args.cassandra_host, args.cassandra_port
        listeners.append(
            CassandraBatchWriter(args.cassandra_keyspace, tables, columns, *server)
        )
    return MonitorOptions(
        interval=args.interval,
        only_new=args.only_new,
        wall_clock=args.wall_clock,
        lateness_seconds=args.lateness,
        closed_windows_only=args.closed_windows_only,
        final=args.final,
        serve_to=args.serve_to,
        listeners=listeners,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Vehicle telemetry on Spark."
    )
    parser.set_defaults(box=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    query = commands.add_parser("query", help="run a named query")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--output", help="a new folder for the result, instead of a preview"
    )
    query.set_defaults(run=_run_query)

    importer = commands.add_parser(
        "import-csv", help="add CSV exports to a table of lines"
    )
    importer.add_argument("files", help="a CSV file, a folder of them or a pattern")
    importer.add_argument("--lines", required=True, help="the table of lines")
    importer.set_defaults(run=_import_csv)

    feed = commands.add_parser("feed", help="publish CSV exports as JSON messages")
    source_group = feed.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", help="a CSV file, folder or pattern; watched with --interval"
    )
    source_group.add_argument(
        "--lines", help="a table of lines, to which import-csv may go on adding"
    )
    _add_topic_arguments(feed)
    _add_stream_arguments(feed)
    feed.set_defaults(run=_run_feed)

    area = commands.add_parser(
        "area-monitor", help="speeds in a box and the busiest locations"
    )
    _add_monitor_arguments(area, needs_box=True)
    area.set_defaults(run=_run_monitor, start=start_area_monitor)

    vehicle = commands.add_parser(
        "vehicle-monitor", help="speeds and top locations per vehicle"
    )
    _add_monitor_arguments(vehicle, needs_box=False)
    vehicle.set_defaults(run=_run_monitor, start=start_vehicle_monitor)

    show = commands.add_parser(
        "show", help="print the newest rows of a monitor's tables"
    )
    show.add_argument("monitor", choices=_MONITOR_RESULTS)
    show.add_argument("--folder", required=True, help="the monitor's folder")
    show.add_argument("--rows", type=int, default=20)
    _add_output_argument(show)
    show.set_defaults(run=_show_results)

    _add_stream_commands(
        commands.add_parser("stream", help="run or resume any other streaming job")
    )
    _add_load_commands(
        commands.add_parser("load", help="run a batch job that maintains a table")
    )
    return parser


def _add_stream_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in STREAMS.items():
        job_parser = subparsers.add_parser(name, help=job.purpose)
        if job.reads == MESSAGES:
            _add_topic_arguments(job_parser)
        else:
            job_parser.add_argument(
                "--input", required=True, help="a growing folder of readings"
            )
        _add_stream_arguments(job_parser)
        _add_job_arguments(job_parser, job)
        job_parser.set_defaults(run=_run_stream, job=job)


def _add_load_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in LOADS.items():
        job_parser = subparsers.add_parser(name, help=job.purpose)
        job_parser.add_argument(
            "--input", required=True, help=f"Parquet with {job.reads}"
        )
        job_parser.add_argument(
            "--folder", required=True, help="for the job's tables; reuse it"
        )
        _add_job_arguments(job_parser, job)
        job_parser.set_defaults(run=_run_load, job=job)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Command) -> None:
    if job.needs == "box":
        _add_box_argument(parser, required=True)
    elif job.needs == "boxes":
        parser.add_argument(
            "--boxes", required=True, help="the table of monitored boxes"
        )
    _add_output_argument(parser)


def _add_box_argument(parser: argparse.ArgumentParser, required: bool) -> None:
    bounds = ("LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX")
    parser.add_argument("--box", nargs=4, required=required, metavar=bounds)


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for plain Parquet copies of the tables"
    )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--topic-folder", help="a folder of messages that stands in for Kafka"
    )
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    add(
        "--topic",
        default=DEFAULT_TOPIC_NAME,
        help="the Kafka topic (default: %(default)s)",
    )
    add(
        "--kafka-option",
        nargs=2,
        metavar=("NAME", "VALUE"),
        **_REPEATABLE_ARG,
        help="for the connector",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--folder",
        required=True,
        help="for the job's tables and checkpoint; reuse it to resume",
    )
    add(
        "--interval",
        help="keep running with this time between batches, such as '5 seconds'",
    )
    add(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most to read from files at once",
    )


def _add_monitor_arguments(parser: argparse.ArgumentParser, needs_box: bool) -> None:
    _add_box_argument(parser, needs_box)
    _add_topic_arguments(parser)
    _add_stream_arguments(parser)
    add = parser.add_argument
    add(
        "--only-new",
        action="store_true",
        help="skip messages from before the first start",
    )
    add(
        "--wall-clock",
        action="store_true",
        help="use processing time, not the broker's",
    )
    add(
        "--lateness",
        type=int,
        metavar="SECONDS",
        help="close windows this long after their end",
    )
    add(
        "--closed-windows-only",
        action="store_true",
        help="write a window once, when it closes",
    )
    add(
        "--final",
        action="store_true",
        help="no more input will come: close the last windows",
    )
    add(
        "--serve-to",
        metavar="FOLDER",
        help="also keep the tables there as plain Parquet",
    )
    add("--print", action="store_true", help="show each batch's results")
    add(
        "--cassandra-keyspace",
        metavar="KEYSPACE",
        help="also copy the results to Cassandra",
    )
    add(
        "--cassandra-host",
        help="instead of the session's spark.cassandra.connection.host",
    )
    add("--cassandra-port", type=int, help="instead of the connector's default")
    add(
        "--cassandra-table",
        nargs=2,
        metavar=("RESULT", "TABLE"),
        **_REPEATABLE_ARG,
        help="rename it",
    )
    add(
        "--cassandra-columns",
        nargs="+",
        metavar=("RESULT", "COLUMN"),
        **_REPEATABLE_ARG,
        help="write only these columns, each a name or 'NAME AS OTHER'",
    )
