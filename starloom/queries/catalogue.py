"""Discover the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in this package's query modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in ("catalogue", "common"):
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name
