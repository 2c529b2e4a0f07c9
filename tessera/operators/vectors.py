"""Column expressions over fixed-length numeric arrays.

Cluster costs are computed from the centres a model returns, as plain array
arithmetic inside generated code: the centres (k short arrays) become one
literal, and each row looks up its own centre by cluster number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance_to_centre(values: Column, cluster: Column,
                               centres: Sequence[Sequence[float]]) -> Column:
    """Squared Euclidean distance from ``values`` to centre number
    ``cluster`` (0-based) of ``centres``."""
    return squared_distance(values.cast("array<double>"),
                            F.element_at(centres_literal(centres), cluster + 1))
