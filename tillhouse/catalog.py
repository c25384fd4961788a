"""Registry of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "sources",
    "storage",
    "quality",
    "analytics",
    "models",
    "streaming",
    "operators",
    "functions",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"tillhouse.{package}.queries") for package in PACKAGES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
