"""Brute-force reference implementation of graph extraction, built on `ast.dump` and `ast.get_source_segment`."""

import ast
import hashlib
import json
import warnings
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

from tests.support.tables import read_rows

FUNCTION_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)
DEFINITION_TYPES = (ast.ClassDef, *FUNCTION_TYPES)


def kind(node):
    return type(node).__name__


def start(node):
    return getattr(node, "lineno", None), getattr(node, "col_offset", None)


def digest(*parts):
    return hashlib.sha1("".join(f"{part}\0" for part in parts).encode()).hexdigest()


def decode(content):
    return (
        None
        if content is None
        else content.decode(errors="replace").replace("\r\n", "\n").replace("\r", "\n")
    )


def tidy(text):
    return "\n".join(map(str.rstrip, text.strip().splitlines()))


def parameters(function):
    return sorted(
        (
            child
            for child in ast.iter_child_nodes(function.args)
            if isinstance(child, ast.arg)
        ),
        key=start,
    )


def _flatten_target(target):
    is_sequence = isinstance(target, (ast.Tuple, ast.List))
    return (
        [leaf for item in target.elts for leaf in _flatten_target(item)]
        if is_sequence
        else [target]
    )


@dataclass(eq=False)
class TraversalStep:
    """One step of an AST traversal. An exception handler gets an extra, non-visit step that binds its name."""

    node: ast.AST
    parent: ast.AST | None
    definitions: tuple
    assigned: bool = False
    is_visit: bool = True

    @cached_property
    def bound_name(self):
        match self.node:
            case ast.ExceptHandler(name=name):
                return None if self.is_visit else name
            case ast.Name(id=name, ctx=ast.Store() | ast.Del()) | ast.arg(arg=name):
                return name
        return self.node.name if isinstance(self.node, DEFINITION_TYPES) else None

    @property
    def binder(self):
        return self.parent if self.assigned else self.node


def _walk_ast(node, parent=None, definitions=(), assigned=False):
    yield TraversalStep(node, parent, definitions, assigned)
    children, targets = list(ast.iter_child_nodes(node)), []
    match node:
        case ast.FunctionDef() | ast.AsyncFunctionDef():
            defaults = node.args.defaults + node.args.kw_defaults
            children = [
                *node.decorator_list,
                *defaults,
                *parameters(node),
                node.returns,
                *node.body,
            ]
        case ast.ClassDef():
            children = node.decorator_list + node.bases + node.keywords + node.body
        case ast.Assign():
            children, targets = [node.value], node.targets
        case ast.AnnAssign():
            children, targets = [node.value, node.annotation], [node.target]
        case ast.AugAssign():
            children, targets = [node.target, node.value], [node.target]
        case (
            ast.Call(func=skipped)
            | ast.Name(ctx=skipped)
            | ast.Attribute(ctx=skipped)
            | ast.arg(annotation=skipped)
        ):
            children = [child for child in children if child is not skipped]
    enclosing_defs = (
        (*definitions, node) if isinstance(node, DEFINITION_TYPES) else definitions
    )
    for child in filter(None, children):
        if isinstance(node, ast.ExceptHandler) and child is node.body[0]:
            yield TraversalStep(node, parent, definitions, is_visit=False)
        yield from _walk_ast(child, node, enclosing_defs)
    for leaf in (leaf for target in targets for leaf in _flatten_target(target)):
        yield from _walk_ast(
            leaf, node, enclosing_defs, assigned=isinstance(leaf, ast.Name)
        )


def _get_blocks_by_edge_type(node):
    match kind(node):
        case "If":
            return {"TRUE": node.body, "FALSE": node.orelse}
        case "For" | "AsyncFor" | "While":
            return {"LOOP": node.body, "ELSE": node.orelse}
        case "Try":
            return {"TRY": node.body, "ELSE": node.orelse, "FINALLY": node.finalbody}
        case "ExceptHandler":
            return {"EXCEPT": node.body}
    return (
        {"NEXT": node.body}
        if isinstance(node, (ast.Module, ast.With, *DEFINITION_TYPES))
        else {}
    )


class File:
    """Reference analysis of one version of a source file at a given repository and path."""

    def __init__(self, repo, path, content):
        self.repo = repo
        self.path = path
        self.text = decode(content)
        self.tree = self.error = None
        try:
            if content is None:
                raise FileNotFoundError
            with warnings.catch_warnings(action="ignore"):
                self.tree = ast.parse(self.text)
        except (FileNotFoundError, SyntaxError, RecursionError, MemoryError) as error:
            self.error = error
        self.steps = list(_walk_ast(self.tree)) if self.tree else []
        self.visits = [step for step in self.steps if step.is_visit]
        self.first = {step.node: step for step in reversed(self.visits)}
        self.node_id = cache(self._node_id)

    def of_type(self, *types):
        return [step for step in self.first.values() if isinstance(step.node, types)]

    def scope(self, step):
        return ".".join(
            [
                *self.path.removesuffix(".py").split("/"),
                *(node.name for node in step.definitions),
            ]
        )

    def name(self, node):
        if isinstance(node, ast.arg):
            return (
                node.arg if isinstance(self.first[node].parent, FUNCTION_TYPES) else ""
            )
        name_or_node = vars(node).get("name") or node
        return (
            name_or_node
            if isinstance(name_or_node, str)
            else vars(name_or_node).get("id", "")
        )

    def line_text(self, node):
        lines = (
            self.text.splitlines()[node.lineno - 1 : node.lineno]
            if start(node)[0]
            else []
        )
        return "".join(lines).strip()

    def _node_id(self, node):
        dump = ast.dump(node, show_empty=True)
        source = ast.get_source_segment(self.text, node) or self.line_text(node)
        parts = (
            self.scope(self.first[node]),
            kind(node),
            self.name(node),
            dump,
            tidy(source) if source else dump,
        )
        return digest(self.repo, self.path, *parts)

    def _visible(self, position):
        """Return the bindings in scope at step `position`, ordered by innermost scope, then most recent."""
        scope_chain = self.steps[position].definitions
        prior_bindings = [
            step for step in reversed(self.steps[:position]) if step.bound_name
        ]
        in_scope = [
            step
            for step in prior_bindings
            if step.definitions == scope_chain[: len(step.definitions)]
        ]
        return sorted(in_scope, key=lambda step: -len(step.definitions))

    @cached_property
    def reads(self):
        """A `(step, binding node)` pair for each visit that reads a bound name."""
        results = []
        for position, step in enumerate(self.steps):
            if isinstance(step.node, ast.Name) and isinstance(step.node.ctx, ast.Load):
                matches = [
                    binding
                    for binding in self._visible(position)
                    if binding.bound_name == step.node.id
                ]
                results += [(step, binding.binder) for binding in matches[:1]]
        return results

    @cached_property
    def calls(self):
        """A `(step, callee, target node)` tuple for each visit to a call. The target is None if unresolved."""
        results = []
        for position, step in enumerate(self.steps):
            if isinstance(step.node, ast.Call):
                callee = ".".join(_get_name_segments(step.node)) or "external.call"
                visible = [
                    (binding, binding.bound_name) for binding in self._visible(position)
                ]
                exact_matches = [
                    binding
                    for binding, name in visible
                    if callee in (name, f"{self.scope(binding)}.{name}")
                ]
                suffix_matches = [
                    binding for binding, name in visible if callee.endswith(f".{name}")
                ]
                results.append(
                    (
                        step,
                        callee,
                        next(
                            (
                                binding.binder
                                for binding in exact_matches + suffix_matches
                            ),
                            None,
                        ),
                    )
                )
        return results

    @cached_property
    def successions(self):
        blocks = (
            block
            for node in self.first
            for block in _get_blocks_by_edge_type(node).items()
        )
        return [
            (src, dst, f"CFG_{name}")
            for name, statements in blocks
            for src, dst in pairwise(statements)
        ]

    def external_id(self, step, callee):
        dump = ast.dump(ast.Constant(callee))
        return digest(
            self.repo, self.path, self.scope(step), "Constant", callee, dump, dump
        )

    @cached_property
    def nodes(self):
        """The node events in wire format, excluding the header fields."""

        def make_event(element_id, node, step, label, **extra):
            span = {name: getattr(node, name, None) for name in ast.stmt._attributes}
            fingerprint = ast.dump(node, show_empty=True)[:1200]
            properties = {
                "node_type": kind(node),
                "line_text": self.line_text(node),
                "fingerprint": fingerprint,
            }
            fields = {
                "kind": kind(node),
                "qualname": self.scope(step),
                "label": label or kind(node),
            }
            return {
                "element_id": element_id,
                **fields,
                "span": span,
                "properties": properties | extra,
            }

        events = []
        for node, step in self.first.items():
            extra = (
                {"arg": node.arg}
                if isinstance(node, ast.arg) and self.name(node)
                else {}
            )
            extra |= {"role": "assignment_target"} if step.assigned else {}
            events.append(
                make_event(self.node_id(node), node, step, self.name(node), **extra)
            )
        for step, callee, target in self.calls:
            if target is None:
                element_id = self.external_id(step, callee)
                events.append(
                    make_event(
                        element_id,
                        ast.Constant(callee),
                        step,
                        callee,
                        role="external_symbol",
                    )
                )
        return events

    @cached_property
    def edges(self):
        """The edge events in wire format, excluding the header fields."""

        def make_event(edge_type, source, target, **properties):
            endpoint_ids = [
                node if isinstance(node, str) else self.node_id(node)
                for node in (source, target)
            ]
            edge_id = digest(
                self.repo,
                self.path,
                edge_type,
                *endpoint_ids,
                json.dumps(properties, sort_keys=True),
            )
            ids = dict(
                zip(["edge_id", "source_id", "target_id"], [edge_id, *endpoint_ids])
            )
            return ids | {"edge_type": edge_type, "properties": properties}

        assignments = [step for step in self.visits if step.assigned]
        return [
            *(
                make_event("AST_CHILD", step.parent, step.node)
                for step in self.visits[1:]
            ),
            *(
                make_event(edge_type, src, dst)
                for src, dst, edge_type in self.successions
            ),
            *(
                make_event(
                    "DFG", step.parent, step.node, name=step.node.id, role="definition"
                )
                for step in assignments
            ),
            *(
                make_event("DFG", binding_node, step.node, name=step.node.id)
                for step, binding_node in self.reads
            ),
            *(
                make_event(
                    "CALLS",
                    step.node,
                    target or self.external_id(step, callee),
                    callee=callee,
                )
                for step, callee, target in self.calls
            ),
        ]

    @cached_property
    def metadata(self):
        edge_counts = Counter(edge["edge_type"][:3] for edge in self.edges)
        return {
            "file_size_bytes": len(self.text.encode()),
            "line_count": max(len(self.text.splitlines()), 1),
            "content_hash": digest(self.path, tidy(self.text)),
            "ast_node_count": len(self.nodes),
            "ast_edge_count": edge_counts["AST"],
            "cfg_edge_count": edge_counts["CFG"],
            "dfg_edge_count": edge_counts["DFG"],
            "call_edge_count": edge_counts["CAL"],
            "class_count": len(self.of_type(ast.ClassDef)),
            "function_count": len(self.of_type(*FUNCTION_TYPES)),
            "import_count": len(self.of_type(ast.Import, ast.ImportFrom)),
        }

    @cached_property
    def ids(self):
        marker = f"{'error' if self.error else 'metadata'}:{self.path}"
        return {
            marker,
            *(node["element_id"] for node in self.nodes),
            *(edge["edge_id"] for edge in self.edges),
        }


def _get_name_segments(expression):
    match expression:
        case ast.Call(func=inner):
            return _get_name_segments(inner)
        case ast.Attribute(value=inner, attr=attr_name):
            return [*_get_name_segments(inner), attr_name]
    return [expression.id] if isinstance(expression, ast.Name) else []


analyse = cache(File)


def read_source_table(data_dir):
    """Return the deduplicated source rows, keyed by `(repo, commit_sha, file_path)`."""
    return {
        (row["repo"], row["commit_sha"], row["file_path"]): row
        for row in read_rows(data_dir, "source_files")
    }


def load_python_files(data_dir):
    rows = read_source_table(data_dir).items()
    return {
        key: analyse(key[0], key[2], row["content"])
        for key, row in rows
        if key[2].endswith(".py")
    }


def load_parsed_files(data_dir):
    return {key: file for key, file in load_python_files(data_dir).items() if file.tree}


def get_latest_snapshots(data_dir):
    scanned = {key[:2] for key in read_source_table(data_dir)}
    commits = sorted(
        read_rows(data_dir, "repo_commits"),
        key=lambda row: (row["committed_at"], row["commit_sha"]),
    )
    return {
        row["repo"]: row["commit_sha"]
        for row in commits
        if (row["repo"], row["commit_sha"]) in scanned
    }.items()
