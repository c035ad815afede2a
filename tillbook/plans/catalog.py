"""Registry of all queries, for lookup by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    customers,
    dashboard,
    ingest,
    predictions,
    products,
    revenue,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    upkeep,
    dashboard,
    revenue,
    customers,
    products,
    predictions,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name and in module order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
