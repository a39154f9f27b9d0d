"""Predefined queries. Each takes a SparkSession and the tracker's folder and returns a DataFrame.

They call the operators and jobs with fixed parameters, so they also serve as usage examples.
Queries that write output use a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The time at which the stored issues were fetched.
RUN_TIME = datetime(2024, 2, 1, 9, 30)

AREAS = (
    "reports",
    "saving",
    "columns",
    "selection",
    "highlights",
    "pages",
    "stores",
    "analytics",
    "history",
    "links",
    "streams",
    "learning",
)


def get_available_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
