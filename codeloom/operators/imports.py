"""Cross-file dependencies within a snapshot, which the per-file graph leaves unresolved."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from codeloom.functions.paths import (
    join_dotted_name,
    enclosing_package,
    importable_name,
)
from codeloom.kernels.outline import SYMBOL, interface_rows, symbol_rows
from codeloom.operators import traversal
from codeloom.operators.relational import earliest, skew_join, top_k_per_group
from codeloom.operators.syntax import Corpus
from codeloom.schemas import SNAPSHOT_KEY, SNAPSHOT_FILE_KEY
from codeloom.workspace import checkpoint, run_concurrently


def _resolve_absolute_module() -> Column:
    """Return the absolute module name of an import statement, resolving relative imports."""
    level = col("dots")
    return join_dotted_name(
        when(level > 0, enclosing_package(col("file_path"), level)), col("module")
    )


def resolve_dependencies(sources: DataFrame) -> DataFrame:
    """Resolve each file's imported modules to the files that provide them in the same snapshot, if any.

    `from m import x` resolves to the module `m.x` if it exists in the snapshot, otherwise to `m`.
    """
    corpus = Corpus(sources)
    path, name = col("file_path"), col("name")
    statements = corpus.facts(partial(symbol_rows, with_calls=False), SYMBOL).filter(
        col("role") == "import"
    )
    imports = (
        corpus.per_file(statements)
        .withColumn("module", _resolve_absolute_module())
        .withColumn("submodule", join_dotted_name(col("module"), name))
    )
    module_paths = sources.groupBy(*SNAPSHOT_KEY, importable_name(path)).agg(
        F.min(path)
    )
    for candidate in ["module", "submodule"]:
        join_keys = [*SNAPSHOT_KEY, candidate]
        imports = skew_join(
            imports,
            module_paths.toDF(*join_keys, f"{candidate}_path"),
            join_keys,
            "left",
        )
    module = when(col("submodule_path").isNotNull(), col("submodule")).otherwise(
        col("module")
    )
    target_path = coalesce("submodule_path", "module_path")
    return imports.groupBy(
        *SNAPSHOT_FILE_KEY,
        module.alias("imported_module"),
        target_path.alias("target_path"),
    ).agg(F.min("line").alias("first_line"))


def find_import_cycles(sources: DataFrame) -> DataFrame:
    """Find the files with circular imports in each snapshot, labelled by strongly connected component."""
    dependencies = resolve_dependencies(sources).filter(
        col("target_path") != col("file_path")
    )
    edges = dependencies.withColumnsRenamed({"file_path": "src", "target_path": "dst"})
    components = traversal.strong_components(edges, SNAPSHOT_KEY).filter(
        col("size") > 1
    )
    return components.withColumnsRenamed(
        {"vertex": "file_path", "component": "group_path", "size": "group_size"}
    )


def resolve_cross_file_calls(sources: DataFrame) -> DataFrame:
    """Resolve calls of names bound by an absolute `from m import x` to the file that defines them."""
    corpus = Corpus(sources)
    symbols = checkpoint(corpus.facts(partial(symbol_rows, with_calls=True), SYMBOL))
    role, path = col("role"), col("file_path")

    imports = symbols.filter(
        (role == "import") & (col("dots") == 0) & col("name").isNotNull()
    )
    local_names = imports.select(
        "text_id", "module", "name", coalesce("alias", "name").alias("local")
    ).distinct()
    called_names = symbols.filter(role == "call").select(
        "text_id", col("name").alias("local"), "times"
    )
    calls = (
        local_names.join(called_names, ["text_id", "local"])
        .groupBy("text_id", "module", "name")
        .agg(F.sum("times").alias("calls"))
    )

    # A file cannot be its own target, so keep a second candidate in case the first by path is the caller.
    symbol_key = [*SNAPSHOT_KEY, "module", "name"]
    exports = corpus.per_file(
        symbols.filter(role == "export").select("text_id", "name").distinct()
    )
    candidates = (
        top_k_per_group(
            exports.withColumn("module", importable_name(path)), symbol_key, [path], 2
        )
        .groupBy(*symbol_key)
        .agg(F.min(path).alias("least"), F.max(path).alias("runner_up"))
    )
    target_path = when(col("least") != path, col("least")).otherwise(col("runner_up"))
    return (
        skew_join(corpus.per_file(calls), candidates, symbol_key)
        .filter(target_path != path)
        .select(
            *SNAPSHOT_FILE_KEY,
            target_path.alias("target_path"),
            col("name").alias("target_name"),
            "calls",
        )
    )


def find_broken_imports(sources: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find imports in each commit of `pairs` that resolve in the parent's snapshot but not in its own.

    `from m import x` resolves if the module `m.x` parses, or if `m` parses and binds `x`. Other imports require
    only their module and have an empty `imported_name`.
    """
    corpus = Corpus(sources)
    role = col("role")
    name = col("imported_name")
    tables = corpus.facts(interface_rows, SYMBOL), corpus.files()
    symbols, files = run_concurrently(
        sources.sparkSession, *(partial(checkpoint, table) for table in tables)
    )
    bindings = symbols.filter(role == "binding").select("text_id", "name")
    module_files = files.select(
        *SNAPSHOT_FILE_KEY, importable_name(col("file_path")).alias("module"), "text_id"
    )
    modules = earliest(module_files, [*SNAPSHOT_KEY, "module"], ["file_path"])
    modules = modules.select(
        "repo", col("commit_sha").alias("snapshot"), "module", "text_id"
    )

    import_key = [*SNAPSHOT_FILE_KEY, "imported_module", "imported_name"]
    imports = skew_join(
        skew_join(files, pairs, SNAPSHOT_KEY),
        symbols.filter(role == "import"),
        ["text_id"],
    ).select(
        *SNAPSHOT_FILE_KEY,
        _resolve_absolute_module().alias("imported_module"),
        when(col("name") != "*", col("name")).otherwise("").alias("imported_name"),
        "line",
        explode(array("commit_sha", "parent_sha")).alias("snapshot"),
    )
    # An import resolves in a snapshot if either lookup finds a binding: the name in the module, or a submodule itself.
    lookups = [
        (col("imported_module"), name),
        (join_dotted_name(col("imported_module"), name), lit("")),
    ]
    candidates = imports.select(
        "*",
        inline(
            array(*(struct(m.alias("module"), n.alias("name")) for m, n in lookups))
        ),
    )
    # Most candidates match no module. Drop them here, or their null `text_id` would skew the next join to one task.
    matched = skew_join(
        candidates, modules.hint("merge"), ["repo", "snapshot", "module"]
    )
    resolved = skew_join(
        matched, bindings.hint("merge"), ["text_id", "name"], "left_semi"
    )
    only_in_parent = bool_and(col("snapshot") != col("commit_sha")).alias("broken")
    broken = (
        resolved.groupBy(*import_key)
        .agg(F.min("line").alias("first_line"), only_in_parent)
        .filter("broken")
    )

    parsable = bindings.filter(col("name") == "").select(
        "text_id", lit(True).alias("parses")
    )
    reason = when(col("parses"), "name_missing").otherwise("module_unparsable")
    reasons = skew_join(modules, parsable, ["text_id"], "left").select(
        "repo", "snapshot", "module", reason
    )
    module_key = [*SNAPSHOT_KEY, "imported_module"]
    with_reasons = skew_join(
        broken, reasons.toDF(*module_key, "fault"), module_key, "left"
    )
    return with_reasons.select(
        *import_key,
        coalesce("fault", lit("module_missing")).alias("reason"),
        "first_line",
    )
