"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from editpulse.plans import (
    attention,
    dashboard,
    editors,
    estimates,
    ingest,
    maintenance,
    predictions,
    processor,
    quality,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    processor,
    streams,
    dashboard,
    maintenance,
    quality,
    trends,
    editors,
    estimates,
    attention,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
