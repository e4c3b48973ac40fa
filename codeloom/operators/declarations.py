"""Index class and function declarations, diff them between commits and detect clones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    posexplode,
    struct,
    when,
)

from codeloom.functions.paths import join_dotted_name
from codeloom.kernels.outline import DECLARATION, declaration_rows
from codeloom.operators.corpus import filter_python_files
from codeloom.operators.relational import skew_join
from codeloom.operators.snapshots import Comparison
from codeloom.operators.syntax import Corpus, qualname
from codeloom.schemas import FILE_KEY, FUNCTION_KINDS, SNAPSHOT_FILE_KEY
from codeloom.workspace import checkpoint


def _extract_declarations(corpus: Corpus, with_shapes: bool) -> DataFrame:
    return corpus.facts(partial(declaration_rows, with_shapes=with_shapes), DECLARATION)


def build_declaration_index(sources: DataFrame) -> DataFrame:
    """Return every class and function with its qualified name, position and parameters."""
    corpus = Corpus(sources)
    declarations = _extract_declarations(corpus, with_shapes=False).filter(
        col("kind").isNotNull()
    )
    return corpus.per_file(declarations).select(
        *SNAPSHOT_FILE_KEY,
        "line",
        "col",
        "end_line",
        "kind",
        qualname(col("name")).alias("qualified_name"),
        (col("kind").isin(FUNCTION_KINDS) & (col("scope_kind") == "ClassDef")).alias(
            "is_method"
        ),
        "parameters",
    )


def diff_declarations(comparison: Comparison) -> DataFrame:
    """Return the declarations that each commit added, removed or structurally modified, matching files by path.

    Files that fail to parse in either version are skipped. If a file declares a name more than once, the last
    declaration is used.
    """
    old_files = filter_python_files(comparison.before).select(
        *SNAPSHOT_FILE_KEY, col("blob").alias("old_blob")
    )
    changed_files = (
        old_files.join(filter_python_files(comparison.after), SNAPSHOT_FILE_KEY, "full")
        .filter(~col("old_blob").eqNullSafe(col("blob")))
        .select(
            *SNAPSHOT_FILE_KEY,
            posexplode(array("old_blob", "blob")).alias("side", "text_id"),
        )
    )
    changed_files = checkpoint(changed_files.filter(col("text_id").isNotNull()))
    corpus = Corpus(filter_python_files(comparison.contents)).restricted_to(
        changed_files
    )
    declarations = checkpoint(
        skew_join(
            changed_files, _extract_declarations(corpus, with_shapes=True), ["text_id"]
        ).drop("parameters")
    )

    parse_failures = declarations.filter(col("kind").isNull())
    old_declaration, new_declaration = (
        F.max(when(col("side") == side, struct("line", "col", "shape")))
        for side in (0, 1)
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("modified")
    )
    return (
        declarations.join(parse_failures, SNAPSHOT_FILE_KEY, "left_anti")
        .groupBy(
            *SNAPSHOT_FILE_KEY,
            join_dotted_name(col("scope"), col("name")).alias("name"),
        )
        .agg(old_declaration.alias("old"), new_declaration.alias("new"))
        .filter(~col("old.shape").eqNullSafe(col("new.shape")))
        .select(
            *SNAPSHOT_FILE_KEY,
            "name",
            change_type.alias("change"),
            col("old.line").alias("old_line"),
            col("new.line").alias("new_line"),
        )
    )


def find_function_clones(sources: DataFrame, min_statements: int = 3) -> DataFrame:
    """Find functions with identical ASTs, ignoring source positions and the function's own name.

    Each clone is reported with its group's size and first member; clone pairs are never enumerated.
    """
    corpus = Corpus(sources)
    functions = _extract_declarations(corpus, with_shapes=True).filter(
        col("kind").isin(FUNCTION_KINDS) & (col("statements") >= min_statements)
    )
    functions = checkpoint(
        corpus.per_file(functions).select(*FILE_KEY, "line", "name", "shape")
    )
    location = struct(
        col("repo").alias("first_repo"),
        col("file_path").alias("first_path"),
        col("line").alias("first_line"),
    )
    clone_groups = (
        functions.groupBy("shape")
        .agg(
            count("*").alias("copies"),
            count_distinct("repo").alias("repos"),
            F.min(location).alias("first"),
        )
        .filter(col("copies") > 1)
    )
    return skew_join(functions, clone_groups, ["shape"]).select(
        *FILE_KEY, "line", "name", "copies", "repos", "first.*"
    )
