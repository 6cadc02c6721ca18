"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module. Each takes a session and a data directory."""
    modules = [
        import_module(f"pitchledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
