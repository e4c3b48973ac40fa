"""Registry of all plans, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from codeloom.plans import (
    analysis,
    commits,
    corpus,
    history,
    parsing,
    statistics,
    stores,
    streams,
    topics,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        corpus,
        parsing,
        commits,
        topics,
        stores,
        history,
        analysis,
        streams,
        statistics,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
