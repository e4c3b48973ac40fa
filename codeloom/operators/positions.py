"""Graph nodes and edges by source position, for tools that reference code by line and column.

Lines are 1-based and columns are 0-based UTF-8 byte offsets. A definition starts after its decorators.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from codeloom.functions.identity import edge_id
from codeloom.kernels.visits import ONLY_LAP, SECOND_LAP
from codeloom.operators import elements, flow, names
from codeloom.operators.syntax import STATEMENT_KINDS, Corpus, is_statement, qualname
from codeloom.schemas import SNAPSHOT_FILE_KEY


def extract_statement_nodes(sources: DataFrame) -> DataFrame:
    """Return each statement's graph node with its kind, scope, label, fingerprint and ID."""
    corpus = Corpus(sources, with_ids=True)
    return corpus.per_file(
        corpus.syntax(STATEMENT_KINDS, fingerprints=True).filter(is_statement())
    ).select(
        *SNAPSHOT_FILE_KEY,
        "line",
        "col",
        "kind",
        qualname().alias("qualname"),
        coalesce("name", "kind").alias("label"),
        "fingerprint",
        "element_id",
    )


def containment_edges(sources: DataFrame) -> DataFrame:
    """Return each parent-child edge with the number of `events` that publish it."""
    corpus = Corpus(sources)
    children = corpus.syntax().filter(
        col("parent_kind").isNotNull() & (col("lap") != SECOND_LAP)
    )
    return corpus.per_file(children).select(
        *SNAPSHOT_FILE_KEY,
        "parent_kind",
        "parent_line",
        "parent_col",
        col("kind").alias("child_kind"),
        col("line").alias("child_line"),
        col("col").alias("child_col"),
        when(col("lap") == ONLY_LAP, 1).otherwise(2).alias("events"),
    )


def extract_control_flow_edges(sources: DataFrame) -> DataFrame:
    """Return an edge from each statement to the next statement in its block."""
    corpus = Corpus(sources)
    return corpus.per_file(
        flow.statement_pairs(corpus.syntax(STATEMENT_KINDS), ["line", "col"])
    ).select(
        *SNAPSHOT_FILE_KEY,
        col("previous.line").alias("source_line"),
        col("previous.col").alias("source_col"),
        col("line").alias("target_line"),
        col("col").alias("target_col"),
        "edge_type",
    )


def extract_definition_edges(sources: DataFrame) -> DataFrame:
    """Return each assigned name with its assignment statement."""
    corpus = Corpus(sources)
    return corpus.per_file(
        corpus.syntax(["Name"]).filter(names.is_assigned_name())
    ).select(
        *SNAPSHOT_FILE_KEY,
        "line",
        "col",
        "name",
        col("parent_kind").alias("statement_kind"),
        col("parent_line").alias("statement_line"),
        col("parent_col").alias("statement_col"),
    )


def extract_scope_bindings(sources: DataFrame) -> DataFrame:
    """Return each name binding with its binding class and scope."""
    corpus = Corpus(sources)
    bindings = corpus.per_file(
        names.extract_bindings(corpus.syntax(names.BINDING_KINDS))
    )
    return bindings.select(
        *SNAPSHOT_FILE_KEY, "line", "col", "name", "binder", qualname().alias("scope")
    )


def def_use_edges(sources: DataFrame) -> DataFrame:
    """Return each read of a bound name with the binding it resolves to."""
    corpus = Corpus(sources)
    fields = ["kind", "line", "col"]
    binder = struct(
        *(
            names.binding_target_column(field, f"parent_{field}").alias(
                f"binder_{field}"
            )
            for field in fields
        )
    )
    reads = names.resolve_uses(
        corpus.syntax(names.BINDING_KINDS),
        col("is_read"),
        ["line", "col", "name"],
        binder,
    )
    # Deduplicate, since both visits to an augmented assignment target usually resolve to the same binding.
    edges = reads.filter(col("binder").isNotNull()).distinct()
    return corpus.per_file(edges).select(
        *SNAPSHOT_FILE_KEY, "line", "col", "binder.*", "name"
    )


def extract_call_sites(sources: DataFrame) -> DataFrame:
    """Return each call site with its dotted callee name and calling scope."""
    corpus = Corpus(sources)
    calls = corpus.per_file(
        corpus.syntax(["Call"]).filter(names.is_call() & col("first_visit"))
    )
    return calls.select(
        *SNAPSHOT_FILE_KEY, "line", "col", "callee", qualname().alias("scope")
    )


def resolve_calls(sources: DataFrame) -> DataFrame:
    """Return each call with its `CALLS` edge and target node.

    `resolution` is `name` if the full callee name is bound, `last_segment` if only its last segment
    is bound, and `external` if the target is a synthetic node, which has no source position.
    """
    corpus = Corpus(sources, with_ids=True)
    qualified_name = qualname(col("name"))
    binder = struct(
        names.binding_target_column("element_id", "parent_id").alias("id"),
        *(
            names.binding_target_column(field, f"parent_{field}").alias(field)
            for field in ["kind", "line", "col"]
        ),
        qualified_name.alias("qualified"),
    )
    keep_cols = ["line", "col", "callee", "scope", "element_id"]
    syntax = corpus.syntax([*names.BINDING_KINDS, "Call"])
    calls = names.resolve_uses(
        syntax, names.is_call() & col("first_visit"), keep_cols, binder, qualified_name
    )
    callee = col("callee")
    edges = (
        corpus.per_file(calls)
        .withColumn("edge", elements.call_edge(col("binder.id")))
        .select("*", "edge.*")
    )
    return edges.select(
        *SNAPSHOT_FILE_KEY,
        "line",
        "col",
        "callee",
        qualname().alias("scope"),
        when(col("binder").isNull(), "external")
        .when(~callee.contains(".") | (callee == col("binder.qualified")), "name")
        .otherwise("last_segment")
        .alias("resolution"),
        edge_id().alias("edge_id"),
        "source_id",
        "target_id",
        coalesce("binder.kind", lit(elements.EXTERNAL_KIND)).alias("target_kind"),
        col("binder.line").alias("target_line"),
        col("binder.col").alias("target_col"),
    )
