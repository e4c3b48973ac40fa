"""Flatten a single AST into rows. Edges, name resolution and counts are computed in Spark."""

import ast
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import sha1
from itertools import accumulate
from operator import attrgetter, itemgetter

from pyspark.sql.types import ArrayType

from codeloom.kernels.trees import FAILURE, Failure, parse, subtree_dumps
from codeloom.kernels.visits import BLOCK_MEMBERS, Visit, visit_order
from codeloom.schemas import BOOLEAN, INT, STRING, struct

FINGERPRINT_LENGTH = 1200
UNKNOWN_CALLEE = "external.call"
# Longer lines are emitted once, as `long_line`, instead of being repeated in each node's `line_text`.
SHORT_LINE_LENGTH = 500

SYNTAX = struct(
    # Unparseable source produces a single row with this column set and all others null.
    failure=FAILURE,
    # Visits are numbered in depth-first order. `moment` is the sort key for name bindings and uses.
    visit=INT,
    moment=INT,
    # False if the node was already visited: a shared operator, or the second pass over a target.
    first_visit=BOOLEAN,
    lap=INT,
    kind=STRING,
    name=STRING,
    callee=STRING,
    is_read=BOOLEAN,
    line=INT,
    col=INT,
    end_line=INT,
    end_col=INT,
    scope=STRING,
    scope_path=ArrayType(INT),
    slot=STRING,
    slot_index=INT,
    parent_visit=INT,
    parent_kind=STRING,
    parent_line=INT,
    parent_col=INT,
)
IDENTIFIED_SYNTAX = struct(
    SYNTAX,
    element_id=STRING,
    # Whether another row from the same file has this `element_id`. If not, the row's node and edges are unique.
    repeated=BOOLEAN,
    parent_id=STRING,
    fingerprint=STRING,
    line_text=STRING,
    long_line=STRING,
)
# Columns needed to build a row's nodes and edges, in addition to the IDs it links to.
_NODE_FIELDS = [
    *[
        "first_visit",
        "kind",
        "name",
        "callee",
        "line",
        "col",
        "end_line",
        "end_col",
        "scope",
        "slot",
        "parent_kind",
    ],
    *IDENTIFIED_SYNTAX.names[len(SYNTAX) :],
]
LINKED_SYNTAX = struct(
    **{name: IDENTIFIED_SYNTAX[name].dataType for name in _NODE_FIELDS},
    # The node that a read or call resolves to, and the statement's control-flow predecessor.
    binder=STRING,
    previous_id=STRING,
)

_get_node_fields = itemgetter(*map(IDENTIFIED_SYNTAX.names.index, _NODE_FIELDS))
_get_element_id = itemgetter(IDENTIFIED_SYNTAX.names.index("element_id"))
_get_position = attrgetter("lineno", "col_offset", "end_lineno", "end_col_offset")
_NULL_SPAN = (None,) * 4


def syntax_rows(text: str | None, kinds: Collection[str] | None) -> Iterator[tuple]:
    """Yield one `SYNTAX` row per node visit, filtered to the node types in `kinds` (default: all)."""
    tree = parse(text)
    if isinstance(tree, Failure):
        yield tuple(tree), *[None] * (len(SYNTAX) - 1)
        return
    yield from _rows(*_collect_visits(tree, kinds))


def identified_rows(
    text: str | None,
    repo: str,
    path: str,
    module: str,
    kinds: Collection[str] | None,
    fingerprints: bool,
    lines: bool,
) -> Iterator[tuple]:
    """Like `syntax_rows`, but yield `IDENTIFIED_SYNTAX` rows, with optional `fingerprints` and source `lines`."""
    tree = parse(text)
    if isinstance(tree, Failure):
        yield tuple(tree), *[None] * (len(IDENTIFIED_SYNTAX) - 1)
        return
    visits, selected = _collect_visits(tree, kinds)
    # A node that is visited more than once takes the scope of its first visit.
    pending = {
        visit.node: visit
        for child in reversed(selected)
        for visit in (child, child.parent)
        if visit
    }
    source = _SourceIndex(text)
    ids = {}
    fingerprint_by_node = {}
    for node, dump in subtree_dumps(tree):
        if visit := pending.pop(node, None):
            qualname = (
                f"{module}.{visit.scope}"
                if module and visit.scope
                else module or visit.scope
            )
            parts = (
                repo,
                path,
                qualname,
                type(node).__name__,
                _get_name_for_id(visit),
                dump,
                source.of(node, dump),
                "",
            )
            ids[node] = sha1("\0".join(parts).encode()).hexdigest()
            if fingerprints:
                fingerprint_by_node[node] = dump[:FINGERPRINT_LENGTH]
    id_counts = Counter(ids[visit.node] for visit in selected)
    for visit, row in zip(selected, _rows(visits, selected)):
        line_fields = source.quote(visit.node) if lines else (None, None)
        element_id = ids[visit.node]
        yield *row, element_id, id_counts[element_id] > 1, visit.parent and ids[
            visit.parent.node
        ], fingerprint_by_node.get(visit.node), *line_fields


def linked_rows(
    text: str | None,
    repo: str,
    path: str,
    module: str,
    uses: list[int] | None,
    binders: list[int] | None,
    statements: list[int] | None,
    predecessors: list[int] | None,
    with_snippets: bool,
) -> Iterator[tuple]:
    """Yield one `LINKED_SYNTAX` row per node visit. Links are two pairs of parallel lists of visit numbers."""
    rows = list(
        identified_rows(
            text,
            repo,
            path,
            module,
            kinds=None,
            fingerprints=with_snippets,
            lines=with_snippets,
        )
    )
    binder_ids, previous_ids = (
        {
            visit: _get_element_id(rows[linked_visit])
            for visit, linked_visit in zip(visits or (), linked_visits or ())
        }
        for visits, linked_visits in [(uses, binders), (statements, predecessors)]
    )
    for visit, row in enumerate(rows):
        yield *_get_node_fields(row), binder_ids.get(visit), previous_ids.get(visit)


class _SourceIndex:
    """Source text indexed by line, so that extracting a node's text is linear in the node's length."""

    def __init__(self, text: str):
        # Column offsets count UTF-8 bytes.
        self._bytes = text.encode()
        self._line_starts = [
            0,
            *accumulate(
                (len(line) + 1 for line in self._bytes.split(b"\n")), initial=0
            ),
        ]
        self._lines = dict(enumerate(map(str.strip, text.splitlines()), start=1))
        self._unquoted = {
            lineno: line
            for lineno, line in self._lines.items()
            if len(line) > SHORT_LINE_LENGTH
        }

    def first_line(self, node: ast.AST) -> str:
        return self._lines.get(node.lineno, "") if node._attributes else ""

    def quote(self, node: ast.AST) -> tuple[str | None, str | None]:
        """Return the node's `line_text` and `long_line`. Each long line is returned only once."""
        line = self.first_line(node)
        return (
            (line, None)
            if len(line) <= SHORT_LINE_LENGTH
            else (None, self._unquoted.pop(node.lineno, None))
        )

    def of(self, node: ast.AST, default: str) -> str:
        """Return the node's source without trailing whitespace, or its first line if its span is empty."""
        if not node._attributes:
            return default
        line, col, end_line, end_col = _get_position(node)
        span = self._bytes[
            self._line_starts[line] + col : self._line_starts[end_line] + end_col
        ]
        text = span.decode(errors="replace") or self.first_line(node)
        return (
            "\n".join(map(str.rstrip, text.strip().splitlines())) if text else default
        )


def _collect_visits(
    tree: ast.Module, kinds: Collection[str] | None
) -> tuple[list[Visit], list[Visit]]:
    """Return all visits made while searching for `kinds`, and the subset that matches `kinds`."""
    node_types = {getattr(ast, kind) for kind in kinds or ()}
    only_statements = node_types and all(
        issubclass(kind, (ast.Module, ast.stmt)) for kind in node_types
    )
    visits = visit_order(tree, BLOCK_MEMBERS if only_statements else ast.AST)
    return visits, (
        [visit for visit in visits if type(visit.node) in node_types]
        if node_types
        else visits
    )


def _rows(visits: list[Visit], selected: list[Visit]) -> Iterator[tuple]:
    # An exception handler's name is bound after its type is evaluated, just before its first statement.
    handler_binding_order = {
        visit.parent.number: 2 * visit.number - 1
        for visit in visits
        if visit.slot == "body"
        and visit.slot_index == 0
        and type(visit.parent.node) is ast.ExceptHandler
    }
    seen = set()
    for (
        number,
        node,
        parent,
        slot,
        slot_index,
        scope_path,
        scope,
        pass_number,
    ) in selected:
        kind = type(node)
        yield (
            None,
            number,
            handler_binding_order.get(number, 2 * number),
            node not in seen,
            pass_number,
            kind.__name__,
            _get_node_name(node),
            _get_callee_name(node) if kind is ast.Call else None,
            kind is ast.Name and type(node.ctx) is ast.Load,
            *_get_span(node),
            scope,
            scope_path,
            slot,
            slot_index,
            *(
                (parent.number, type(parent.node).__name__, *_get_span(parent.node)[:2])
                if parent
                else _NULL_SPAN
            ),
        )
        seen.add(node)


def _get_span(node: ast.AST) -> tuple:
    return _get_position(node) if node._attributes else _NULL_SPAN


def _get_node_name(node: ast.AST) -> str | None:
    kind = type(node)
    if kind is ast.Name:
        return node.id
    if kind is ast.TypeAlias:
        return node.name.id
    return node.arg if kind is ast.arg else getattr(node, "name", None)


def _get_name_for_id(visit: Visit) -> str:
    """Return the name used in the node's ID. Lambda parameters are anonymous in the graph."""
    is_lambda_parameter = (
        type(visit.node) is ast.arg and type(visit.parent.node) is ast.arguments
    )
    return "" if is_lambda_parameter else _get_node_name(visit.node) or ""


def _get_callee_name(expression: ast.expr) -> str:
    """Return the callee's dotted name, ignoring intermediate calls: `a.b().c()` gives `a.b.c`."""
    segments = []
    while isinstance(expression, (ast.Call, ast.Attribute)):
        if isinstance(expression, ast.Call):
            expression = expression.func
        else:
            segments.append(expression.attr)
            expression = expression.value
    if isinstance(expression, ast.Name):
        segments.append(expression.id)
    return ".".join(reversed(segments)) or UNKNOWN_CALLEE
