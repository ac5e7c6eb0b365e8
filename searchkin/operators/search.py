"""Searches of a point table around one probe vector.

Each search is a filter or a top-k over one scan, so Spark runs it as a
single pass with no shuffle beyond the final merge of per-task top-k lists
(``TakeOrderedAndProject``). Rows with invalid vectors never appear.

Boundaries: a box is closed on both sides and an inverted box is empty; a
radius search keeps distances strictly below ``r``, compared after the square
root, so ``r = 0`` returns nothing. Top-k ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, axis, distance, is_valid_vector, vector_lit
from searchkin.operators.points import valid_points


def _probe(probe: Sequence[float] | Column, dim: int) -> Column:
    if isinstance(probe, Column):
        return probe
    if len(probe) != dim:
        raise ValueError(f"probe has {len(probe)} coordinates, expected {dim}")
    return vector_lit(probe)


def box_search(points: DataFrame, low: Sequence[float], high: Sequence[float],
               dim: int = DIM) -> DataFrame:
    """Points with ``low[i] <= v[i] <= high[i]`` on every axis, unchanged."""
    if len(low) != dim or len(high) != dim:
        raise ValueError("box bounds must have one value per axis")
    cond = is_valid_vector("vector", dim)
    for i in range(dim):
        cond = cond & (axis("vector", i) >= float(low[i])) & (axis("vector", i) <= float(high[i]))
    return points.filter(cond)


def radius_search(points: DataFrame, probe, r: float, metric: str = "l2",
                  dim: int = DIM, id_col: str = "user_id") -> DataFrame:
    """Points strictly closer than ``r`` to ``probe``, with their distance."""
    d = distance("vector", _probe(probe, dim), metric, dim)
    return (valid_points(points, dim)
            .select(id_col, d.alias("distance"))
            .filter(F.col("distance") < F.lit(float(r))))


def radius_search_l2(points: DataFrame, probe, r: float, dim: int = DIM,
                     id_col: str = "user_id") -> DataFrame:
    """Points strictly within Euclidean distance ``r`` of ``probe``."""
    return radius_search(points, probe, r, "l2", dim, id_col)


def radius_search_l1(points: DataFrame, probe, r: float, dim: int = DIM,
                     id_col: str = "user_id") -> DataFrame:
    """Points strictly within Manhattan distance ``r`` of ``probe``."""
    return radius_search(points, probe, r, "l1", dim, id_col)


def k_nearest(points: DataFrame, probe, k: int, where: Column | None = None,
              dim: int = DIM, id_col: str = "user_id",
              keep: Sequence[str] = ()) -> DataFrame:
    """The ``k`` points nearest to ``probe`` by L2, ``rank`` 1 the nearest.

    ``where`` filters the points before ranking. ``k`` above the number of
    points returns them all; ``k <= 0`` returns nothing.
    """
    pts = valid_points(points, dim)
    if where is not None:
        pts = pts.filter(where)
    ranked = (pts.select(id_col, *keep, distance("vector", _probe(probe, dim), "l2", dim)
                         .alias("distance"))
              .orderBy("distance", id_col)
              .limit(max(int(k), 0)))
    rank = F.row_number().over(Window.orderBy("distance", id_col)).cast("int")
    return ranked.withColumn("rank", rank)


def nearest(points: DataFrame, probe, dim: int = DIM, id_col: str = "user_id") -> DataFrame:
    """The single point nearest to ``probe``; ties to the smaller id."""
    return k_nearest(points, probe, 1, dim=dim, id_col=id_col, keep=("cluster",)) \
        .select(id_col, "distance", "cluster")


def valid_probe_rows(probes: DataFrame, dim: int = DIM) -> DataFrame:
    return probes.filter(is_valid_vector("vector", dim))
