"""Extract a source file's declarations, imports and calls for the cross-file and cross-commit jobs."""

import ast
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql.types import ArrayType

from codeloom.kernels.trees import Failure, parse, subtree_dumps
from codeloom.kernels.visits import BLOCK_MEMBERS, DEFINITIONS, visit_order
from codeloom.schemas import BINARY, INT, LONG, STRING, struct

DECLARATION = struct(
    kind=STRING,
    name=STRING,
    scope=STRING,
    scope_kind=STRING,
    line=INT,
    col=INT,
    end_line=INT,
    parameters=ArrayType(STRING),
    # The number of nested statements at any depth, and a hash of the AST excluding positions and its own name.
    statements=INT,
    shape=BINARY,
)
# `role` is `import`, `export` (a top-level definition) or `call` (to an unqualified name, counted in `times`).
# `interface_rows` emits the role `binding` instead of the last two.
SYMBOL = struct(
    role=STRING,
    module=STRING,
    dots=INT,
    name=STRING,
    alias=STRING,
    line=INT,
    times=LONG,
)


def _hash_definitions(definition: ast.stmt) -> dict[ast.AST, bytes]:
    return {
        node: sha256(dump.replace(f"name={node.name!r}", "", 1).encode()).digest()
        for node, dump in subtree_dumps(definition)
        if isinstance(node, DEFINITIONS)
    }


def declaration_rows(text: str | None, with_shapes: bool) -> Iterator[tuple]:
    """Yield one `DECLARATION` row per class or function, or a single all-null row if parsing fails."""
    tree = parse(text)
    if isinstance(tree, Failure):
        yield (None,) * len(DECLARATION)
        return
    visits = visit_order(tree, (*BLOCK_MEMBERS, ast.arg))
    parameters = {}
    statement_counts = Counter()
    ast_hashes = {}
    for visit in visits:
        if isinstance(visit.node, ast.arg):
            parameters.setdefault(visit.parent.number, []).append(visit.node.arg)
        elif isinstance(visit.node, ast.stmt):
            statement_counts.update(visit.scope_path)
    for visit in (visit for visit in visits if isinstance(visit.node, DEFINITIONS)):
        node = visit.node
        if with_shapes and node not in ast_hashes:
            ast_hashes = _hash_definitions(node)
        yield (
            type(node).__name__,
            node.name,
            visit.scope,
            type(visits[visit.scope_path[-1]].node).__name__,
            node.lineno,
            node.col_offset,
            node.end_lineno,
            parameters.get(visit.number, []),
            statement_counts[visit.number],
            ast_hashes.get(node),
        )


def symbol_rows(text: str | None, with_calls: bool) -> Iterator[tuple]:
    """Yield `SYMBOL` rows for imports, exports and optionally calls. Yield nothing if parsing fails."""
    tree = parse(text)
    if isinstance(tree, Failure):
        return
    for visit in visit_order(tree, BLOCK_MEMBERS):
        node = visit.node
        yield from _import_rows(node)
        if isinstance(node, DEFINITIONS) and visit.parent.node is tree:
            yield "export", None, None, node.name, None, node.lineno, 1
    if with_calls:
        callees = (node.func for node in ast.walk(tree) if isinstance(node, ast.Call))
        for name, call_count in Counter(
            callee.id for callee in callees if isinstance(callee, ast.Name)
        ).items():
            yield "call", None, None, name, None, None, call_count


def interface_rows(text: str | None) -> Iterator[tuple]:
    """Yield `SYMBOL` rows for a file's imports and the names it binds outside any function or class.

    The empty name represents the module itself, so only unparseable source has no binding rows.
    """
    tree = parse(text)
    if isinstance(tree, Failure):
        return
    for visit in visit_order(tree, BLOCK_MEMBERS):
        yield from _import_rows(visit.node)
    names, stack = {""}, [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, DEFINITIONS):
            names.add(node.name)
        elif isinstance(node, ast.alias):
            names.add(node.asname or node.name.partition(".")[0])
        elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Store):
            names.add(node.id)
        else:
            stack += ast.iter_child_nodes(node)
    yield from (("binding", None, None, name, None, None, 1) for name in names - {"*"})


def _import_rows(node: ast.AST) -> Iterator[tuple]:
    if isinstance(node, ast.Import):
        for alias in node.names:
            yield "import", alias.name, 0, None, alias.asname, node.lineno, 1
    elif isinstance(node, ast.ImportFrom):
        for alias in node.names:
            yield "import", node.module, node.level, alias.name, alias.asname, node.lineno, 1
