"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "jobs",
    "sources",
    "quality",
    "segments",
    "enrichment",
    "reports",
    "households",
    "carriers",
    "campaigns",
    "estimates",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each topic's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"hearthscope.{topic}.queries") for topic in TOPICS
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
