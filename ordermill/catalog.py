"""Catalog of named queries, which take a session and a table directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "reports", "quality", "accounts", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"ordermill.{package}.queries")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = query
    return queries
