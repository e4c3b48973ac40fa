"""Plans that parse source files into a code property graph, publish its events and load the stores."""

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs.end_to_end import Stores
from codeloom.jobs.maintenance import replace_tables
from codeloom.operators import (
    declarations,
    events,
    extraction,
    imports,
    positions,
    syntax,
)
from codeloom.operators.corpus import (
    FileSelection,
    get_latest_snapshots,
    filter_python_files,
    select_files,
)
from codeloom.operators.graph import union_graph_elements
from codeloom.plans.inputs import resolve_output_folder, read_python_sources
from codeloom.schemas import SNAPSHOT_FILE_KEY, SPAN_SCHEMA
from codeloom.sources.event_log import LOG_COMPRESSION, append_to_log, replace_log
from codeloom.sources.tables import read_table, read_tables


def _read_latest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_snapshots(
        *read_tables(spark, data_dir, "source_files", "repo_commits")
    )


def file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parsed file's size, line count, content hash, graph counts and declaration counts."""
    metadata = extraction.metadata_events(
        extraction.measure(read_python_sources(spark, data_dir))
    )
    return metadata.drop("schema_version", "event_time")


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that cannot be read or parsed, with the type and position of the error."""
    return syntax.find_parse_failures(read_python_sources(spark, data_dir))


def parse_repo_to_event_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: FileSelection = FileSelection(),
    compression: str | None = LOG_COMPRESSION,
) -> DataFrame:
    """Append the events of all selected files to a JSON Lines log and return per-snapshot totals."""
    extracted = extraction.extract(
        select_files(read_table(spark, data_dir, "source_files"), selection),
        stored=False,
    )
    append_to_log(
        events.encode_extraction(extracted),
        resolve_output_folder(spark, output),
        compression,
    )
    return extraction.run_totals(extracted.outcomes)


def parse_files_to_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = LOG_COMPRESSION,
) -> DataFrame:
    """Overwrite a JSON Lines log with the events of all Python files and report each file's outcome."""
    extracted = extraction.extract(read_python_sources(spark, data_dir), stored=False)
    replace_log(
        events.encode_extraction(extracted),
        resolve_output_folder(spark, output),
        compression,
    )
    return extraction.file_report(extracted.outcomes)


def corpus_graph_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every file's complete graph to node and edge tables and return their union."""
    graph = extraction.extract(read_python_sources(spark, data_dir)).graph()
    elements = union_graph_elements(
        *replace_tables(
            resolve_output_folder(spark, output), nodes=graph.nodes, edges=graph.edges
        )
    )
    identity_cols = [
        "element",
        "id",
        "kind",
        "source_id",
        "target_id",
        "qualname",
        "label",
    ]
    property_cols = ["line_text", "fingerprint", "arg", "callee", "name", "role"]
    return elements.select(
        *SNAPSHOT_FILE_KEY,
        *identity_cols,
        *SPAN_SCHEMA.names,
        *property_cols,
        "occurrences"
    )


def sources_to_stores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: FileSelection = FileSelection(),
) -> DataFrame:
    """Parse, publish and load each repository's latest snapshot, then return the stores' record counts."""
    return Stores(spark, resolve_output_folder(spark, output)).load(
        select_files(_read_latest_sources(spark, data_dir), selection)
    )


def statement_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one graph node per statement, with an ID that is stable across commits and moves within a scope."""
    return positions.extract_statement_nodes(read_python_sources(spark, data_dir))


def top_syntax_kinds(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank the most frequent AST node kinds in the corpus."""
    return syntax.rank_syntax_kinds(read_python_sources(spark, data_dir), top)


def containment_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parent-child edges between AST nodes."""
    return positions.containment_edges(read_python_sources(spark, data_dir))


def control_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from each statement to the next one in its block."""
    return positions.extract_control_flow_edges(read_python_sources(spark, data_dir))


def definition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from each assignment statement to its target names."""
    return positions.extract_definition_edges(read_python_sources(spark, data_dir))


def scope_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each name binding with its scope, position and binding construct."""
    return positions.extract_scope_bindings(read_python_sources(spark, data_dir))


def def_use_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract def-use edges linking each read of a name to its latest visible binding."""
    return positions.def_use_edges(read_python_sources(spark, data_dir))


def call_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every call with its dotted callee name and the calling scope."""
    return positions.extract_call_sites(read_python_sources(spark, data_dir))


def resolved_call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call to a binding by full name or last segment, falling back to a synthetic external node."""
    return positions.resolve_calls(read_python_sources(spark, data_dir))


def declaration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every class and function by qualified name and position."""
    return declarations.build_declaration_index(read_python_sources(spark, data_dir))


def cloned_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structurally identical functions in the latest snapshots, so a fix can be applied to every clone."""
    return declarations.find_function_clones(
        filter_python_files(_read_latest_sources(spark, data_dir))
    )


def import_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's imported modules and resolve them to files in the same snapshot."""
    return imports.resolve_dependencies(read_python_sources(spark, data_dir))


def import_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of files with circular imports in each snapshot."""
    return imports.find_import_cycles(read_python_sources(spark, data_dir))


def cross_file_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve imported callees to their definitions in other files of the same snapshot."""
    return imports.resolve_cross_file_calls(read_python_sources(spark, data_dir))
