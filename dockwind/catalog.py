"""Discovery of built-in queries: public functions with the exact signature `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
PACKAGES = ("plans", "models", "quality", "analytics", "streaming", "learning")


def discover_queries() -> dict[str, Query]:
    """Return the built-in queries keyed by name, in module order."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"dockwind.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            queries |= {
                member.__name__: member for member in members if _is_query(member)
            }
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
