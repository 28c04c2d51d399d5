"""Vector arithmetic on array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.randomness import seeded_uniform


def dot(left: str | Column, right: str | Column) -> Column:
    """Return the dot product, summed in element order, or null if either vector is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def unrolled_dot(left: str, right: str, width: int) -> Column:
    """Unroll :func:`dot` for the hot path. It is compiled instead of interpreted, which makes it three times as fast.

    The sum starts with an ``aggregate`` over an empty array. This excludes it from whole-stage code generation, which
    would put all terms into a single method too large for the JVM to optimize.
    """
    terms = [f"{left}[{i}] * {right}[{i}]" for i in range(width)]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 8])})" for i in range(0, len(terms), 8)]
    return F.expr(
        f"aggregate(slice({left}, 1, 0), 0D, (total, x) -> total) + {terms[0]}"
    )


def dropout(
    vector: str | Column, probability: float, seed: int, salt: str, key: str
) -> Column:
    """Apply inverted dropout: zero each element with ``probability`` and rescale to preserve the expected value."""
    if not 0 <= probability < 1:
        raise ValueError(
            f"The dropout probability must be at least 0 and below 1, not {probability}."
        )
    return F.transform(
        vector,
        lambda x, i: F.when(
            seeded_uniform(seed, salt, key, i) < probability, 0.0
        ).otherwise(x / (1 - probability)),
    )


def scale_vector(vector: str | Column, factor: float | Column) -> Column:
    return F.transform(vector, lambda x: x * factor)


def vector_literal(values: Iterable[float]) -> Column:
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def mean_vector(df: DataFrame, column: str, width: int) -> list[float]:
    """Return the element-wise mean of a vector column, or a zero vector if ``df`` is empty."""
    means = dict(
        df.select(F.posexplode(column)).groupBy("pos").agg(F.avg("col")).collect()
    )
    return [means.get(position, 0.0) for position in range(width)]


def is_finite_vector(vector: str | Column, width: int) -> Column:
    """Check that the vector has exactly ``width`` elements and none is null, NaN or infinite. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce((F.array_size(vector) == width) & all_finite, F.lit(False))
