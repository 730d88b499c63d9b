"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

# Packages that have a ``queries`` module, in pipeline order.
PACKAGES = (
    "intake",
    "profiling",
    "cleaning",
    "warehouse",
    "reports",
    "plans",
    "analysis",
    "spatial",
    "models",
    "incremental",
    "streaming",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [import_module(f"wrackline.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
