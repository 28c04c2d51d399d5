"""Registry of the ``starloom.queries`` functions by name, auto-discovered so that new queries are always tested."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import exploring, preparing, recommending, scoring


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        exploring,
        preparing,
        scoring,
        recommending,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] == "DataFrame"
}
