"""Column expressions for repository-relative paths and the Python module names derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)


def is_python(path: Column) -> Column:
    return path.endswith(".py")


def split_path(path: Column) -> Column:
    """Split a path into components. Ordering by them sorts `a/b.py` before `a-b/c.py` and `a.py`."""
    return split(path, "/")


def top_level(path: Column) -> Column:
    return substring_index(path, "/", 1)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor folders of the path, each with a trailing slash. The root is the empty string."""
    return transform(
        split_path(path),
        lambda _, depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", path, lit("/"), depth), lit("/"))
        ),
    )


def join_dotted_name(*parts: Column) -> Column:
    """Join name parts with dots, skipping those that are empty or null."""
    return concat_ws(".", *(when(part != "", part) for part in parts))


def module_name(path: Column) -> Column:
    """The name that opens every scope of a file in the graph: `a/__init__.py` is `a.__init__`."""
    return replace(left(path, length(path) - len(".py")), lit("/"), lit("."))


def importable_name(path: Column) -> Column:
    """The name under which other files import this one: `src/a/__init__.py` is `a`."""
    stem = regexp_replace(path, r"\Asrc/|((?<![^/])__init__)?\.py\z", "")
    return array_join(array_remove(split_path(stem), ""), ".")


def enclosing_package(path: Column, level: Column) -> Column:
    """Return the base package of a relative import with `level` leading dots."""
    folders = array_remove(
        split_path(regexp_replace(path, r"\Asrc/|(?<![^/])[^/]*+\z", "")), ""
    )
    return array_join(
        F.slice(folders, 1, greatest(size(folders) - level + 1, lit(0))), "."
    )
