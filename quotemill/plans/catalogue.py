"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import (
    alerting,
    analysis,
    collection,
    learning,
    loading,
    lookups,
    marts,
    steps,
    streams,
)

_QUERY_MODULES = (
    collection,
    loading,
    marts,
    lookups,
    alerting,
    analysis,
    streams,
    learning,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
