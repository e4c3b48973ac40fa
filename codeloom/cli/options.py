"""Shared CLI options and the helpers that apply them."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from codeloom.operators.corpus import FileSelection
from codeloom.operators.events import TOPICS, Topics, encode_events
from codeloom.operators.extraction import Events
from codeloom.sources import event_log, kafka
from codeloom.sources.folders import replace_json


def add_selection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--include-tests",
        action="store_true",
        help="keep tests/ folders and test_*.py files",
    )
    parser.add_argument(
        "--exclude-pattern",
        action="append",
        default=[],
        help="drop paths that contain this text",
    )
    parser.add_argument(
        "--exclude-top-level",
        action="append",
        default=[],
        help="drop this top-level folder",
    )


def selection(arguments: Namespace) -> FileSelection:
    return FileSelection(
        arguments.include_tests, arguments.exclude_pattern, arguments.exclude_top_level
    )


def add_topics(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic-prefix", default="", help="text in front of all four topic names"
    )


def topics(arguments: Namespace) -> Topics:
    return TOPICS.renamed(
        **{
            field: arguments.topic_prefix + topic.name
            for field, topic in TOPICS._asdict().items()
        }
    )


def add_event_targets(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="folder of the JSON-lines event log")
    parser.add_argument(
        "--compression", help="codec of the log's files, such as gzip or lz4"
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers to publish to")
    add_topics(parser)


def send(events: Events, arguments: Namespace) -> None:
    send_records(
        encode_events(events, topics(arguments)), arguments, event_log.append_to_log
    )


def send_records(records: DataFrame, arguments: Namespace, write_log: Callable) -> None:
    if arguments.output:
        write_log(records, arguments.output, arguments.compression)
    if arguments.brokers:
        kafka.publish(records, arguments.brokers)


def add_report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", required=True, help="folder for the whole report, as JSON lines"
    )
    add_preview(parser)


def report(df: DataFrame, arguments: Namespace) -> None:
    preview(replace_json(df, arguments.report), arguments)


def add_preview(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--preview",
        type=int,
        metavar="ROWS",
        help="also print so many of the written rows",
    )


def preview(df: DataFrame, arguments: Namespace) -> None:
    if arguments.preview is None:
        return
    lines = df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).take(
        arguments.preview
    )
    for (line,) in lines:
        print(line)
    if len(lines) == arguments.preview and (omitted_count := df.count() - len(lines)):
        print(
            f"{omitted_count} more rows were written but are not shown", file=sys.stderr
        )
