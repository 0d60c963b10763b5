"""Discovery of named queries: the public functions of each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "ingest", "models", "quality", "history", "streaming", "learning")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and the raw table directory."""
    modules = [import_module(f"tiergate.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
