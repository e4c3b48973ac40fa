"""Parse source text with the standard library's `ast` module and serialize its subtrees."""

import ast
import warnings
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

from codeloom.schemas import INT, STRING, struct

FAILURE = struct(error_type=STRING, message=STRING, lineno=INT, offset=INT)


class Failure(NamedTuple):
    error_type: str
    message: str
    lineno: int | None = None
    offset: int | None = None


def parse(text: str | None) -> ast.Module | Failure:
    """Parse source text into an AST, or return a `Failure` describing the error."""
    if text is None:
        return Failure("FileNotFoundError", "the file is missing or unreadable")
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.parse(text)
    except SyntaxError as error:
        return Failure(
            type(error).__name__,
            error.msg or "invalid syntax",
            error.lineno,
            error.offset,
        )
    except (
        ValueError,
        OverflowError,
        RecursionError,
        MemoryError,
        SystemError,
    ) as error:
        return Failure(
            type(error).__name__, str(error) or "the text is too complex to parse"
        )


def failure_rows(text: str | None) -> list[tuple]:
    """Return one `FAILURE` row if parsing fails, otherwise an empty list."""
    result = parse(text)
    return [tuple(result)] if isinstance(result, Failure) else []


def subtree_dumps(root: ast.AST) -> Iterator[tuple[ast.AST, str]]:
    """Yield every node in `root` with its `ast.dump(node, show_empty=True)` string, children before parents.

    Dumps are built iteratively from child dumps, so no subtree is traversed twice and deep nesting
    cannot overflow the stack.
    """
    nodes = [root]
    # Operators and contexts are singletons with no fields, so each is dumped only once.
    singleton_dumps: dict[ast.AST, str] = {}
    for node in nodes:
        for field in node._fields:
            value = getattr(node, field)
            for child in value if type(value) is list else (value,):
                if isinstance(child, ast.AST):
                    if child._fields or child._attributes:
                        nodes.append(child)
                    elif child not in singleton_dumps:
                        singleton_dumps[child] = f"{type(child).__name__}()"
    yield from singleton_dumps.items()

    pending_dumps: dict[ast.AST, str] = {}

    def render(value: object) -> str:
        if isinstance(value, ast.AST):
            return pending_dumps.pop(value, None) or singleton_dumps[value]
        # `repr` raises on integers with thousands of digits, which a hex literal can produce.
        return str(Decimal(value)) if type(value) is int else repr(value)

    for node in reversed(nodes):
        kind, fields = type(node), []
        for field in kind._fields:
            value = getattr(node, field)
            if type(value) is list:
                fields.append(
                    f"{field}=[{', '.join([render(item) for item in value])}]"
                )
            elif value is not None or not hasattr(kind, field):
                fields.append(f"{field}={render(value)}")
        pending_dumps[node] = dump = f"{kind.__name__}({', '.join(fields)})"
        yield node, dump
