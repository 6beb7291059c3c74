"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatcast.queries import (
    forecasts,
    ingestion,
    monitoring,
    panel,
    pricing,
    profiles,
    streams,
)

MODULES = (ingestion, profiles, panel, pricing, forecasts, monitoring, streams)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
