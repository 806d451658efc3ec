"""Predefined queries over a folder of Parquet tables, each called as ``query(spark, folder)``.

Date-dependent queries also take a ``run_date``. Queries that write tables use a new scratch lake
and return the data read back from it. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB SQL; the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    )
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
