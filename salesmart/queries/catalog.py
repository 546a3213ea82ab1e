"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import (
    dashboard,
    estimates,
    growth,
    history,
    loads,
    measures,
    quality,
    questions,
    security,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    staging,
    loads,
    history,
    quality,
    questions,
    measures,
    dashboard,
    growth,
    security,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
