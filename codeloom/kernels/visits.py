"""Define which AST nodes are included in the graph and their traversal order."""

import ast
from operator import attrgetter
from typing import NamedTuple

# Synthetic slot for the targets of an assignment statement.
ASSIGNED = "assigned"
# An augmented assignment's target is visited in two passes: before its value and again after it.
ONLY_LAP, FIRST_LAP, SECOND_LAP = 0, 1, 2

DEFINITIONS = (ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef)
BLOCK_MEMBERS = (ast.stmt, ast.excepthandler, ast.match_case)

# Fields included in the graph, in traversal order. Node types not listed here include all their fields.
_PARAMETERS = [
    "args.posonlyargs",
    "args.args",
    "args.vararg",
    "args.kwonlyargs",
    "args.kwarg",
]
_DEF_FIELDS = [
    "decorator_list",
    "args.defaults",
    "args.kw_defaults",
    *_PARAMETERS,
    "returns",
    "body",
]
_FIELD_OVERRIDES = {
    ast.Module: ["body"],
    ast.ClassDef: ["decorator_list", "bases", "keywords", "body"],
    ast.FunctionDef: _DEF_FIELDS,
    ast.AsyncFunctionDef: _DEF_FIELDS,
    ast.Assign: ["value", ASSIGNED],
    ast.AnnAssign: ["value", "annotation", ASSIGNED],
    ast.AugAssign: ["target", "value", ASSIGNED],
    ast.Call: ["args", "keywords"],
    ast.Attribute: ["value"],
    ast.Name: [],
    ast.arg: [],
    ast.Constant: [],
}
_AUG_ASSIGN_PASSES = {"target": FIRST_LAP, "value": ONLY_LAP, ASSIGNED: SECOND_LAP}


class Visit(NamedTuple):
    number: int
    node: ast.AST
    parent: "Visit | None"
    # The parent field that holds the node, and the node's index within that field.
    slot: str | None
    slot_index: int
    # Visit numbers of the enclosing module and definitions, outermost first, and the dotted scope name.
    scope_path: tuple[int, ...]
    scope: str
    lap: int


def _get_assignment_targets(statement: ast.stmt) -> list[ast.expr]:
    """Return an assignment's targets from left to right, flattening tuples and lists."""
    targets = (
        statement.targets if isinstance(statement, ast.Assign) else [statement.target]
    )
    while any(isinstance(target, (ast.Tuple, ast.List)) for target in targets):
        targets = [
            item for target in targets for item in getattr(target, "elts", [target])
        ]
    return targets


# Maps each AST node type to its (slot, getter) pairs in traversal order.
_SLOTS = {
    kind: [
        (slot, _get_assignment_targets if slot == ASSIGNED else attrgetter(slot))
        for slot in _FIELD_OVERRIDES.get(kind, kind._fields)
    ]
    for name, kind in vars(ast).items()
    if isinstance(kind, type) and issubclass(kind, ast.AST) and not name.startswith("_")
}


def visit_order(
    tree: ast.Module, node_types: type | tuple[type, ...] = ast.AST
) -> list[Visit]:
    """Traverse the module depth-first, descending only into `node_types`. A visit's number is its list index."""
    visits = []
    stack = [(tree, None, None, 0, (0,), "", ONLY_LAP)]
    while stack:
        visit = Visit(len(visits), *stack.pop())
        visits.append(visit)
        node = visit.node
        scope_path = visit.scope_path
        scope = visit.scope
        pass_number = visit.lap
        if isinstance(node, DEFINITIONS):
            scope_path = (*scope_path, visit.number)
            scope = f"{scope}.{node.name}" if scope else node.name
        children = []
        for slot, getter in _SLOTS[type(node)]:
            if type(node) is ast.AugAssign:
                pass_number = _AUG_ASSIGN_PASSES[slot]
            value = getter(node)
            if isinstance(value, node_types):
                children.append((value, visit, slot, 0, scope_path, scope, pass_number))
            elif type(value) is list:
                for index, child in enumerate(value):
                    if isinstance(child, node_types):
                        children.append(
                            (child, visit, slot, index, scope_path, scope, pass_number)
                        )
        stack += reversed(children)
    return visits
