"""Query catalog: every function in `plans` and `streaming` that takes `(spark, data_dir)`."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from gridlake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name, in module order."""
    return {
        name: func
        for package in (plans, streaming)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
        for name, func in getmembers(import_module(module.name), isfunction)
        if func.__module__ == module.name
        and _required_params(func) == ["spark", "data_dir"]
    }


def _required_params(func: Callable) -> list[str]:
    parameters = signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
