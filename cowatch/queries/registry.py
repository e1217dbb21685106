"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cowatch.queries import (
    approximate,
    catalog,
    quality,
    recommendations,
    text_jobs,
    updates,
)

MODULES = (
    text_jobs,
    recommendations,
    updates,
    catalog,
    quality,
    approximate,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
