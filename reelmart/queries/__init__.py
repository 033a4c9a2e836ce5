"""Predefined jobs that run on a folder of raw Parquet tables.

Each public function in the ``TOPICS`` modules takes ``(spark, data_dir)`` and returns a
DataFrame. It applies the library's models and plans to the tables, and writes any output
to a new folder under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with
equivalent DuckDB queries, which the tests use as reference implementations.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loads",
    "layers",
    "increments",
    "members",
    "inventory",
    "ratings",
    "activity",
    "audits",
    "quality",
    "estimates",
    "models",
    "streams",
)


def get_all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined jobs keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
