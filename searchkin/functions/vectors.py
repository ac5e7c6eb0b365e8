"""Column expressions over fixed-length vectors stored as ``array<double>``.

Every expression is unrolled over the axes into plain arithmetic, so it stays
inside whole-stage code generation (no lambdas, no Python). Elements are read
with ``get``, which yields null past the end of an array instead of failing,
so a malformed row can never abort a job through an index error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 6

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def axis(v: Column | str, i: int) -> Column:
    """Coordinate ``i`` of ``v``; null when ``v`` is null or too short."""
    return F.get(_col(v), i)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def is_valid_vector(v: Column | str, dim: int = DIM) -> Column:
    """True when ``v`` is non-null, has ``dim`` elements and all are finite.

    Never null, so it can be negated safely.
    """
    v = _col(v)
    cond = v.isNotNull() & (F.size(v) == dim)
    for i in range(dim):
        cond = cond & _finite(axis(v, i))
    return F.coalesce(cond, F.lit(False))


def reject_reason(v: Column | str, dim: int = DIM) -> Column:
    """The first failing validity check of ``v``, or null for a valid vector.

    Checks in order: ``null_vector``, ``wrong_dim``, ``null_element``,
    ``nan``, ``infinite``.
    """
    v = _col(v)
    elems = [axis(v, i) for i in range(dim)]

    def any_of(pred) -> Column:
        out = F.lit(False)
        for e in elems:
            out = out | F.coalesce(pred(e), F.lit(False))
        return out

    return (F.when(v.isNull(), F.lit("null_vector"))
            .when(F.size(v) != dim, F.lit("wrong_dim"))
            .when(any_of(lambda e: e.isNull()), F.lit("null_element"))
            .when(any_of(F.isnan), F.lit("nan"))
            .when(any_of(lambda e: F.abs(e) == F.lit(INF)), F.lit("infinite")))


def vector_key(v: Column | str, dim: int = DIM) -> Column:
    """``v`` with every ``-0.0`` turned into ``0.0``, for grouping and joins.

    Spark compares array elements bit-wise in joins and aggregations, so two
    vectors that differ only in the sign of a zero would be different keys.
    Adding ``0.0`` maps ``-0.0`` to ``0.0`` and leaves every other value as is.
    """
    return F.array(*[axis(v, i) + F.lit(0.0) for i in range(dim)])


def squared_l2(a: Column | str, b: Column | str, dim: int = DIM) -> Column:
    """Sum of squared differences, added left to right over the axes."""
    total = None
    for i in range(dim):
        d = axis(a, i) - axis(b, i)
        total = d * d if total is None else total + d * d
    return total


def l2(a: Column | str, b: Column | str, dim: int = DIM) -> Column:
    """Euclidean distance: the square root of :func:`squared_l2`."""
    return F.sqrt(squared_l2(a, b, dim))


def l1(a: Column | str, b: Column | str, dim: int = DIM) -> Column:
    """Manhattan distance: the sum of absolute differences over the axes."""
    total = None
    for i in range(dim):
        d = F.abs(axis(a, i) - axis(b, i))
        total = d if total is None else total + d
    return total


def distance(a: Column | str, b: Column | str, metric: str = "l2",
             dim: int = DIM) -> Column:
    if metric == "l2":
        return l2(a, b, dim)
    if metric == "l1":
        return l1(a, b, dim)
    raise ValueError(f"unknown metric {metric!r}; use 'l2' or 'l1'")


def vector_lit(values: Sequence[float]) -> Column:
    """A constant vector."""
    return F.array(*[F.lit(float(x)) for x in values])


def constant_vector(value: float, dim: int = DIM) -> Column:
    return vector_lit([value] * dim)
