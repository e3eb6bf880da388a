"""Vector expressions over ``ARRAY<FLOAT>`` factor columns.

Dot products are unrolled into a plain left-to-right sum of products in
double precision.  That keeps them inside whole-stage code generation (a
higher-order ``aggregate(zip_with(...))`` is interpreted) and makes every
engine that sums in the same order produce bit-identical scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column, rank: int) -> Column:
    """``sum(a[i] * b[i])`` for i in 0..rank-1, in double, left to right."""
    terms = [
        a.getItem(i).cast("double") * b.getItem(i).cast("double") for i in range(rank)
    ]
    return reduce(lambda x, y: x + y, terms)


def scaled(v: Column, weight: Column, rank: int) -> Column:
    """``weight * v`` as an ``ARRAY<DOUBLE>`` of length ``rank``."""
    return F.array(*[weight * v.getItem(i).cast("double") for i in range(rank)])


def is_usable_vector(v: Column, rank: int) -> Column:
    """True when ``v`` is non-null, has ``rank`` entries and all are finite."""
    finite = F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(v.isNotNull() & (F.size(v) == rank) & finite, F.lit(False))
