"""Command line for scheduled and long-running use (``python -m logferry`` or spark-submit).

Commands:

* ``consume`` - run every configured consumer route, once over what the topics hold (default)
  or continuously with ``--continuous``.
* ``produce`` - publish text files, a keyed table, a warehouse table or several of them to a topic
  with the topic's delivery settings.
* ``job`` - run one job of ``logferry.jobs`` over a folder of input tables and show or save it.
"""

from __future__ import annotations

import argparse
import inspect
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from logferry import jobs
from logferry.plans.publishing import file_messages, keyed_messages, publish_messages, table_messages
from logferry.sinks.topics import settings_for
from logferry.sources.catalog import read_table
from logferry.sources.files import read_text_lines
from logferry.sources.keyed import KeyedTable, read_cells
from logferry.sources.topics import KafkaEndpoint, TopicTable
from logferry.streaming.commits import consume_and_commit
from logferry.streaming.routes import RouteRoots, run_consumer_routes, start_consumer_routes


def job_functions() -> dict[str, object]:
    """Public jobs of ``logferry.jobs``: functions of (spark, folder), other arguments being optional."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and inspect.signature(fn).return_annotation == "DataFrame":
                found[name] = fn
    return found


def _kafka(args) -> KafkaEndpoint:
    """The brokers, with the settings given as ``key=value`` (security protocol, login, ...)."""
    settings = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaEndpoint(args.bootstrap_servers, settings)


def _source(args) -> TopicTable | KafkaEndpoint:
    if args.bootstrap_servers:
        return _kafka(args)
    if not args.topics:
        raise SystemExit("give --topics (a topic table folder) or --bootstrap-servers")
    return TopicTable(args.topics, args.topic_glob)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logferry", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    consume = sub.add_parser("consume", help="run the configured consumer routes")
    consume.add_argument("--routes", required=True, help="consumer route table (Parquet)")
    consume.add_argument("--topics", help="topic table folder")
    consume.add_argument("--topic-glob", help="file name filter inside the topic table folder")
    consume.add_argument("--bootstrap-servers", help="Kafka brokers instead of a topic table")
    consume.add_argument("--keyed-root", required=True, help="folder of keyed tables")
    consume.add_argument("--archive-root", required=True, help="folder under which archive prefixes go")
    consume.add_argument("--checkpoint-root", required=True, help="folder of route checkpoints")
    consume.add_argument("--database-root", help="folder for warehouse databases created by routes")
    consume.add_argument("--continuous", action="store_true", help="keep consuming until stopped")
    consume.add_argument("--max-files", type=int, help="most files a micro-batch takes from a topic table")
    consume.add_argument("--max-offsets", type=int, help="most offsets a micro-batch takes from Kafka, or a step from each partition with --commit-log")
    consume.add_argument("--commit-log", help="start every group from its position in this log, and commit the new ones there")
    consume.add_argument("--trigger", help="processing-time trigger for --continuous, e.g. '10 seconds'")

    produce = sub.add_parser("produce", help="publish files, a keyed table or a warehouse table")
    produce.add_argument(
        "--from", dest="origins", choices=["file", "keyed", "table"], nargs="+", required=True, help="what to publish, in one run"
    )
    produce.add_argument("--path", help="text files (file), or keyed table folder (keyed) without --keyed")
    produce.add_argument("--keyed", help="keyed table folder (keyed)")
    produce.add_argument("--cells", help="plain Parquet cell table to publish instead of a keyed table (keyed)")
    produce.add_argument("--database", help="warehouse database (table)")
    produce.add_argument("--table", help="warehouse table (table)")
    produce.add_argument("--topic", required=True)
    produce.add_argument("--key", help="message key; messages are unkeyed without it")
    produce.add_argument(
        "--form", nargs="+", default=[], choices=["json", "summary", "bracketed", "delimited"],
        help="keyed: json (default) or summary; table: bracketed (default) or delimited",
    )
    produce.add_argument("--specs", required=True, help="topic specification table (Parquet)")
    produce.add_argument("--target", help="topic table folder to publish to")
    produce.add_argument("--bootstrap-servers", help="Kafka brokers instead of a topic table")

    for command in (consume, produce):
        command.add_argument(
            "--kafka-option", action="append", default=[], metavar="KEY=VALUE",
            help="Kafka client setting such as security.protocol=SASL_SSL; may be repeated",
        )

    job = sub.add_parser("job", help="run one job over a folder of input tables")
    job.add_argument("name", choices=sorted(job_functions()))
    job.add_argument("--input", required=True, help="folder holding the input tables")
    job.add_argument("--output", help="write the result here as Parquet instead of showing it")
    job.add_argument("--show", type=int, default=20, help="rows to show")
    return parser


def _consume(spark: SparkSession, args) -> None:
    routes = spark.read.parquet(args.routes)
    source = _source(args)
    if args.commit_log:
        if args.continuous or args.bootstrap_servers:
            raise SystemExit("--commit-log goes with a topic table and without --continuous")
        roots = RouteRoots(args.keyed_root, args.archive_root, args.checkpoint_root, args.database_root)
        moved = consume_and_commit(spark, source, routes, args.commit_log, roots, max_offsets=args.max_offsets)
        moved.orderBy("group_id", "topic", "partition").show(moved.count(), truncate=False)
        return
    if args.continuous:
        roots = RouteRoots(
            args.keyed_root, args.archive_root, args.checkpoint_root, args.database_root,
            max_files_per_trigger=args.max_files, max_offsets_per_trigger=args.max_offsets,
        )
        running = start_consumer_routes(spark, source, routes, roots, processing_time=args.trigger)
        for query in running.values():
            query.awaitTermination()
        return
    report = run_consumer_routes(
        spark, source, routes, args.keyed_root, args.archive_root, args.checkpoint_root, args.database_root,
        max_files_per_trigger=args.max_files, max_offsets_per_trigger=args.max_offsets,
    )
    report.show(report.count(), truncate=False)
    if report.where("error IS NOT NULL").count():
        raise SystemExit("some routes failed; see their error above")


def _produce(spark: SparkSession, args) -> None:
    frames = []
    if "file" in args.origins:
        frames.append(file_messages(read_text_lines(spark, args.path), args.topic, args.key))
    if "keyed" in args.origins:
        cells = spark.read.parquet(args.cells) if args.cells else read_cells(spark, KeyedTable(args.keyed or args.path))
        frames.append(keyed_messages(cells, args.topic, args.key, form="summary" if "summary" in args.form else "json"))
    if "table" in args.origins:
        rows = read_table(spark, args.database, args.table)
        frames.append(table_messages(rows, args.topic, args.key, form="delimited" if "delimited" in args.form else "bracketed"))
    msgs = reduce(DataFrame.unionByName, frames)
    if args.bootstrap_servers:
        target = _kafka(args)
    elif args.target:
        target = TopicTable(args.target)
    else:
        raise SystemExit("give --target (a topic table folder) or --bootstrap-servers")
    publish_messages(spark, msgs, target, settings_for(spark.read.parquet(args.specs), args.topic))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"logferry-{args.command}").getOrCreate()
    if args.command == "consume":
        _consume(spark, args)
    elif args.command == "produce":
        _produce(spark, args)
    else:
        result = job_functions()[args.name](spark, args.input)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
