"""Catalog of named queries for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from registerflow.plans import (
    analysing,
    estimating,
    harvesting,
    loading,
    maintenance,
    reporting,
    searching,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            harvesting,
            loading,
            reporting,
            searching,
            maintenance,
            streams,
            estimating,
            analysing,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
