"""Predefined queries over a directory of input tables, with one subpackage per domain.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output accept
an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their subpackage. It is
a DuckDB query over the input tables, which the tests use as the reference result. In those files,
``a``, ``p``, ``q`` and ``o`` are a group's availability, performance, quality and OEE.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
