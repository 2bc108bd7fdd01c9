"""Registry of built-in queries. Each query takes a session and a directory of source tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.ingest",
    "plans.warehouse",
    "plans.dashboard",
    "plans.quality",
    "plans.timetable",
    "plans.punctuality",
    "plans.operations",
    "plans.fleet",
    "plans.network",
    "plans.learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"kerbtime.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
