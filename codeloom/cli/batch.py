"""CLI commands for batch jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from codeloom.cli import options
from codeloom.functions.times import utc_literal
from codeloom.jobs import topics as topic_jobs
from codeloom.jobs.commit_updates import apply_commits
from codeloom.jobs.end_to_end import Stores
from codeloom.operators import corpus, events, extraction, logs
from codeloom.operators.replay import replay_summaries
from codeloom.operators.snapshots import Comparison
from codeloom.plans.catalog import PLANS
from codeloom.schemas import TABLE_SCHEMAS
from codeloom.sources import checkouts, event_log
from codeloom.sources.folders import replace_table
from codeloom.workspace import materialize


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp


def _add_checkout_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--repo",
        help="read the input as a checked-out folder of the repository with this name",
    )
    parser.add_argument(
        "--commit", default="HEAD", help="the checkout's commit (default: %(default)s)"
    )
    parser.add_argument(
        "--event-time",
        type=_parse_utc_time,
        help="the UTC time of a checkout's events (default: now)",
    )


def _add_input_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="a Parquet table of source files, or a checkout (see --repo)",
    )
    _add_checkout_args(parser)


def _table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _listing(
    spark: SparkSession,
    path: str,
    arguments: Namespace,
    selection: corpus.FileSelection,
) -> DataFrame:
    """List files from a source table or a checkout. Paths passed with `--file` bypass the selection rules."""
    requested_paths = getattr(arguments, "file", None)
    if not arguments.repo:
        sources = _table(spark, "source_files", path)
        return (
            sources.filter(col("file_path").isin(requested_paths))
            if requested_paths
            else sources
        )
    checkout = spark.createDataFrame(
        [(arguments.repo, arguments.commit, path)], checkouts.CHECKOUT_SCHEMA
    )
    if requested_paths:
        return checkout.withColumn("file_path", explode(lit(requested_paths)))
    return checkouts.list_files(checkout, selection)


def _read_sources(
    spark: SparkSession,
    path: str,
    arguments: Namespace,
    selection: corpus.FileSelection = corpus.ALL_PYTHON_FILES,
) -> DataFrame:
    """Read source files. A checkout is materialised once because its files may change while the job runs."""
    files = _listing(spark, path, arguments, selection)
    if not arguments.repo:
        return files
    event_time = utc_literal((arguments.event_time or datetime.now(UTC)).isoformat())
    return materialize(checkouts.read_files(files, event_time), "sources")


def discover(spark: SparkSession, arguments: Namespace) -> None:
    """Summarise each snapshot's Python files: the total, counts by top-level folder and the first paths."""
    selection = options.selection(arguments)
    files = _listing(spark, arguments.input, arguments, selection)
    options.report(
        corpus.summarize_snapshots(files, selection, [selection.include_tests]),
        arguments,
    )


def _extract_and_publish(
    sources: DataFrame, arguments: Namespace, write_log: Callable
) -> DataFrame:
    """Extract events from the sources, publish them to the configured targets and return per-file outcomes."""
    extracted = extraction.extract(
        sources, stored=bool(arguments.output and arguments.brokers)
    )
    options.send_records(
        events.encode_extraction(extracted, options.topics(arguments)),
        arguments,
        write_log,
    )
    return extracted.outcomes


def _require_event_target(arguments: Namespace) -> None:
    if not (arguments.output or arguments.brokers):
        raise SystemExit("the events need a target: --output, --brokers or both")


def parse_repo(spark: SparkSession, arguments: Namespace) -> None:
    """Parse whole repositories, append their events to a log or publish them, and report the totals."""
    _require_event_target(arguments)
    selection = options.selection(arguments)
    sources = corpus.select_files(
        _read_sources(spark, arguments.input, arguments, selection), selection
    )
    options.report(
        extraction.run_totals(
            _extract_and_publish(sources, arguments, event_log.append_to_log)
        ),
        arguments,
    )


def _add_file_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file",
        action="append",
        help="a relative path to parse (default: every Python file)",
    )


def parse_files(spark: SparkSession, arguments: Namespace) -> None:
    """Parse files without applying discovery rules, overwrite the event log and report each file's outcome."""
    _require_event_target(arguments)
    sources = _read_sources(spark, arguments.input, arguments)
    sources = sources if arguments.file else corpus.filter_python_files(sources)
    options.report(
        extraction.file_report(
            _extract_and_publish(sources, arguments, event_log.replace_log)
        ),
        arguments,
    )


def _add_version_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--newer",
        required=True,
        help="the newer sources: a Parquet table or a checkout",
    )
    parser.add_argument(
        "--older",
        help="the older sources, one snapshot per repository (default: the newer ones)",
    )
    parser.add_argument(
        "--renames",
        help="a Parquet table of moves: repo, commit_sha, new_path, old_path",
    )
    _add_checkout_args(parser)


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Compare two versions of every file and report the counts of added, removed and unchanged IDs."""
    new_sources = _read_sources(spark, arguments.newer, arguments)
    old_sources = (
        _read_sources(spark, arguments.older, arguments)
        if arguments.older
        else new_sources.limit(0)
    )
    renames = (
        _table(spark, "file_renames", arguments.renames) if arguments.renames else None
    )
    options.report(
        replay_summaries(Comparison.of_corpora(old_sources, new_sources, renames)),
        arguments,
    )


def _add_stores_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--commits",
        help="a Parquet table of commits, to take each repository's newest snapshot",
    )
    parser.add_argument(
        "--stores", required=True, help="folder of the topics and the stores"
    )


def load_stores(spark: SparkSession, arguments: Namespace) -> None:
    """Parse, publish and load sources into the graph and document stores, then report the stores' contents."""
    selection = options.selection(arguments)
    sources = _read_sources(spark, arguments.input, arguments, selection)
    if arguments.commits:
        sources = corpus.get_latest_snapshots(
            sources, _table(spark, "repo_commits", arguments.commits)
        )
    stores = Stores(spark, arguments.stores, options.topics(arguments))
    options.report(stores.load(corpus.select_files(sources, selection)), arguments)


def _add_commit_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="a Parquet table of source files with both snapshots",
    )
    parser.add_argument(
        "--commits", required=True, help="a Parquet table of commits and their parents"
    )
    parser.add_argument(
        "--commit", help="the commit to apply (default: each repository's newest)"
    )
    parser.add_argument(
        "--stores",
        required=True,
        help="folder of the stores, and by default of the event log",
    )
    parser.add_argument(
        "--select",
        action="store_true",
        help="choose files as load-stores does (default: all)",
    )


def apply_commit(spark: SparkSession, arguments: Namespace) -> None:
    """Apply one commit to the stores, extracting only changed files and deleting stale records."""
    sources = _table(spark, "source_files", arguments.input)
    commits = _table(spark, "repo_commits", arguments.commits)
    commits = (
        commits.filter(col("commit_sha") == arguments.commit)
        if arguments.commit
        else commits
    )
    if not (arguments.output or arguments.brokers):
        arguments.output = f"{arguments.stores}/log"
    stores = Stores(spark, arguments.stores, options.topics(arguments))
    publish = partial(options.send, arguments=arguments)
    selection = (
        options.selection(arguments) if arguments.select else corpus.ALL_PYTHON_FILES
    )
    report = apply_commits(
        stores, sources, corpus.get_latest_commits(sources, commits), publish, selection
    )
    options.report(report, arguments)


def _add_log_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="a JSON-lines event log: a file or a folder"
    )
    options.add_topics(parser)


def profile_log(spark: SparkSession, arguments: Namespace) -> None:
    """Count a log's lines, files, topics, node kinds and edge types."""
    options.report(
        logs.profile_logs(
            event_log.read_log(spark, arguments.log), options.topics(arguments)
        ),
        arguments,
    )


def _add_extract_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        choices=events.Topics._fields,
        default="metadata",
        help="the topic to extract",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the events, the malformed lines and the report",
    )


def republish(spark: SparkSession, arguments: Namespace) -> None:
    """Extract one topic's events from a log as JSON lines that the streaming commands can read."""
    topic = getattr(options.topics(arguments), arguments.topic)
    result = topic_jobs.republish(
        event_log.read_log(spark, arguments.log), arguments.output, topic
    )
    options.preview(result.report, arguments)


def _add_plan_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the logs, tables or stores that the plan writes"
    )
    parser.add_argument(
        "--result", required=True, help="folder for the returned rows, as Parquet"
    )


def plan(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined plan on a folder of input tables."""
    run_plan = PLANS[arguments.name]
    if arguments.output and "output" not in inspect.signature(run_plan).parameters:
        raise SystemExit(
            f"{arguments.name} writes nothing itself; its rows go to --result"
        )
    result_df = run_plan(
        spark,
        arguments.tables,
        **({"output": arguments.output} if arguments.output else {}),
    )
    options.preview(replace_table(result_df, arguments.result), arguments)


COMMANDS = {
    discover: [_add_input_args, options.add_selection, options.add_report],
    parse_repo: [
        _add_input_args,
        options.add_selection,
        options.add_event_targets,
        options.add_report,
    ],
    parse_files: [
        _add_input_args,
        _add_file_args,
        options.add_event_targets,
        options.add_report,
    ],
    replay: [_add_version_args, options.add_report],
    load_stores: [
        _add_input_args,
        options.add_selection,
        _add_stores_args,
        options.add_topics,
        options.add_report,
    ],
    apply_commit: [
        _add_commit_args,
        options.add_selection,
        options.add_event_targets,
        options.add_report,
    ],
    profile_log: [_add_log_args, options.add_report],
    republish: [_add_log_args, _add_extract_args, options.add_preview],
    plan: [_add_plan_args, options.add_preview],
}
