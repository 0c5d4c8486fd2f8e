"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "plans",
    "landing",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "baskets",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module."""
    module = importlib.import_module(f"cartwheel.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages. Each takes a session and a directory of raw extracts."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
