"""Plans for discovering, selecting, decoding and hashing corpus files."""

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import corpus
from codeloom.operators.corpus import FileSelection
from codeloom.plans.inputs import resolve_output_folder, read_python_sources
from codeloom.sources.folders import replace_json
from codeloom.sources.tables import read_table

# Also excludes vendored code and any path containing a cache or build folder name, even as a substring.
STRICT_SELECTION = FileSelection(
    top_levels=("vendor",), patterns=("__pycache__", ".venv", "build", "dist", ".git")
)


def discover_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each snapshot's Python files, with and without tests, and write the summaries as JSON."""
    summaries = corpus.summarize_snapshots(
        read_table(spark, data_dir, "source_files"), FileSelection(), [False, True]
    )
    return replace_json(summaries, resolve_output_folder(spark, output))


def select_corpus_files(
    spark: SparkSession, data_dir: str, selection: FileSelection = STRICT_SELECTION
) -> DataFrame:
    """Return each path's module name and the exclusion rule it matches, if any."""
    return corpus.classify_paths(read_table(spark, data_dir, "source_files"), selection)


def decode_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each Python file, tolerating encoding errors, and count its bytes and lines."""
    return corpus.decode_source_files(read_python_sources(spark, data_dir))


def normalized_content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each Python file after normalising line endings and trailing whitespace."""
    return corpus.normalize_files(read_python_sources(spark, data_dir))
