"""Every query by name. A query takes a session and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "metrics", "quality", "analytics", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """The public functions of each package's `queries` module."""
    modules = [import_module(f"rallyhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
