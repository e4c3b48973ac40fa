"""Extract name bindings from syntax rows and resolve reads and calls to those bindings.

Only modules, classes and functions introduce a scope. A use resolves to the latest preceding binding
in the innermost enclosing scope that has one, regardless of control flow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    last,
    lit,
    struct,
    substring_index,
    when,
)

from codeloom.kernels.visits import ASSIGNED, FIRST_LAP
from codeloom.operators.relational import repartition_by_key, hash_prefixed_keys, latest
from codeloom.schemas import DECLARATION_KINDS

BINDING_KINDS = [*DECLARATION_KINDS, "arg", "ExceptHandler", "Name"]


def is_assigned_name() -> Column:
    """Match names that are assignment statement targets, directly or through tuple or list unpacking."""
    return (col("kind") == "Name") & (col("slot") == ASSIGNED)


def is_call() -> Column:
    return col("kind") == "Call"


def is_use() -> Column:
    return col("is_read") | is_call()


def binding_class() -> Column:
    """Classify how a syntax row binds its `name`, or return null if it is not a binding."""
    kind = col("kind")
    return (
        when(kind.isin(DECLARATION_KINDS), "definition")
        .when(kind == "arg", "parameter")
        .when((kind == "ExceptHandler") & col("name").isNotNull(), "handler")
        .when(is_assigned_name(), "assignment")
        .when((kind == "Name") & ~col("is_read"), "other")
    )


def binding_target_column(node_col: str, parent_col: str) -> Column:
    """Select a column of the binding's target: the parent statement for an assigned name, otherwise the node itself."""
    return when(is_assigned_name(), col(parent_col)).otherwise(col(node_col))


def extract_bindings(syntax: DataFrame) -> DataFrame:
    """Return one syntax row per binding site, with its binding class in `binder`."""
    deduplicated = syntax.filter(col("lap") != FIRST_LAP)
    return deduplicated.withColumn("binder", binding_class()).filter(
        col("binder").isNotNull()
    )


def _join_bindings_as_of(
    syntax: DataFrame,
    keep_cols: Sequence[str],
    binding_value: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Expand each use to one row per enclosing scope, with the latest `binding_value` for its name as `_seen`.

    This as-of join forward-fills the latest binding over a window, avoiding a many-to-many join for names
    that are assigned and read often. Calls match on the last segment of the callee. Downstream steps reuse
    the single shuffle by `text_id`, which is safe because a text is no larger than its original input row.
    """
    candidates = syntax.select(
        *dict.fromkeys(["text_id", "visit", *keep_cols]),
        col("moment").alias("_moment"),
        coalesce(substring_index("callee", ".", -1), "name").alias("_name"),
        when(is_use(), col("scope_path"))
        .otherwise(F.slice("scope_path", -1, 1))
        .alias("_scopes"),
        when(binding_class().isNotNull(), binding_value).alias("_offer"),
    )
    running_window = (
        Window.partitionBy(*hash_prefixed_keys("text_id", "_scope", "_name"))
        .orderBy("_moment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_key(candidates, "text_id", num_partitions)
        .withColumn("_scope", explode_outer("_scopes"))
        .withColumn("_seen", last("_offer", ignorenulls=True).over(running_window))
    )


def resolve_uses(
    syntax: DataFrame,
    use_filter: Column,
    keep_cols: Sequence[str],
    binder: Column,
    qualified_name: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Resolve the rows matching `use_filter` to their bindings, returning `text_id`, `keep_cols` and `binder`.

    `binder` is evaluated on the binding's row and is null if no binding is visible. If `qualified_name` is
    given, a binding whose qualified name exactly matches a dotted callee takes precedence over inner scopes.
    """
    helper_cols = {
        "_wanted": use_filter,
        "_dotted": when(col("callee").contains("."), col("callee")),
    }
    uses_and_bindings = syntax.withColumns(helper_cols).filter(
        use_filter | binding_class().isNotNull()
    )
    binding_value = struct(
        binder.alias("binder"),
        (lit("") if qualified_name is None else qualified_name).alias("name"),
    )
    candidates = _join_bindings_as_of(
        uses_and_bindings, [*keep_cols, *helper_cols], binding_value, num_partitions
    ).filter("_wanted")
    # Inner scopes have higher scope numbers.
    precedence = [
        col("_seen").isNotNull(),
        col("_seen.name").eqNullSafe(col("_dotted")),
        "_scope",
    ]
    return latest(candidates, ["text_id", "visit"], precedence).select(
        "text_id", *keep_cols, "_seen.binder"
    )


def with_bound_flag(syntax: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `text_id`, `visit` and `keep_cols` for every syntax row, with a flag for whether its name is `bound`."""
    grouped = _join_bindings_as_of(syntax, keep_cols, lit(True)).groupBy(
        "text_id", "visit", *keep_cols
    )
    return grouped.agg((count("_seen") > 0).alias("bound"))
