"""Optimizer barrier that prevents Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row. Intended for use in ``withColumn``.

    Spark inlines a projected column's expression into every downstream filter and lambda. It does not inline through
    a generator, so the expression is wrapped in one that yields exactly one row.
    """
    return F.explode_outer(F.array(expr))
