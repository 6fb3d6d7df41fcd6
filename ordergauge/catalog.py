"""Discover named queries: public functions with the signature ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "quality", "plans", "reports", "changes", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in package order."""
    queries = {}
    for package in (import_module(f"ordergauge.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            queries |= {
                name: f for name, f in members.items() if _is_query(f, module.name)
            }
    return queries


def _is_query(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    parameters = list(inspect.signature(member).parameters)
    return parameters == ["spark", "data_dir"] and not member.__name__.startswith("_")
