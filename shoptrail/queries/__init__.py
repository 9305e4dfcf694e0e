"""Predefined queries over an archive directory, each a function of ``(spark, data_dir)``.

Queries that write data use the shared scratch directory and return what they read back. Where a
result can be expressed in SQL, an adjacent ``<name>.sql`` is an independent DuckDB reference query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the subpackages, keyed by name."""
    packages = (info.name for info in pkgutil.iter_modules(__path__) if info.ispkg)
    modules = (import_module(f"{__name__}.{package}") for package in packages)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs for clean events and target rows to a DuckDB statement.

    Each ``$definitions`` placeholder expands to the same CTEs, over the inputs in scope there.
    """
    ctes = (resources.files(__name__) / "clean_events_and_targets.sql").read_text()
    return f"$definitions SELECT * FROM (\n{statement}\n)".replace("$definitions", ctes)


def get_expected_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL over the archive tables, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None
