"""K-Means for several numbers of clusters in shared passes over the points.

Every pass labels each point under all models at once and adds up their clusters, so
trying more numbers of clusters costs arithmetic but no further scans. The models start
from one list of spread-out seeds, of which each takes as many as it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, axis
from searchkin.operators.points import valid_points
from searchkin.session import cut_lineage

#: Points that seeds are chosen from. The passes that follow use all points.
SEED_SAMPLE = 5000


def spread_seeds(points: DataFrame, n: int, seed: int, sample: int = SEED_SAMPLE) -> list[tuple[float, ...]]:
    """Up to ``n`` distinct points, each drawn with more chance the farther it lies from those before.

    They come from the ``sample`` distinct vectors with the smallest hashes under ``seed``.
    """
    drawn = points.select("vector").distinct().orderBy(F.xxhash64("vector", F.lit(seed)), "vector").limit(sample).collect()
    vectors, pick = np.array([r.vector for r in drawn]), np.random.default_rng(seed)
    chosen: list[int] = []
    while len(chosen) < min(n, len(vectors)):
        away = ((vectors[:, None] - vectors[chosen]) ** 2).sum(axis=2).min(axis=1) if chosen else np.ones(len(vectors))
        if not away.sum():
            break
        chosen.append(int(pick.choice(len(vectors), p=away / away.sum())))
    return [tuple(vectors[i].tolist()) for i in chosen]


def assign_and_sum(points: DataFrame, models: dict[int, np.ndarray], dim: int = DIM) -> dict[tuple[int, int], tuple[int, np.ndarray, float]]:
    """Points, summed vectors and summed squared distances of every cluster of every model, in one pass.

    Each task adds up its own points, so a handful of rows per task leaves it.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(centers), dim + 2)) for k, centers in models.items()}
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, dim)
            for k, centers in models.items():
                away = sum((x[:, i, None] - centers[:, i]) ** 2 for i in range(dim))
                nearest = away.argmin(axis=1)
                terms = [np.ones(len(x)), *x.T, away[np.arange(len(x)), nearest]]
                totals[k] += np.stack([np.bincount(nearest, weights=t, minlength=len(centers)) for t in terms], axis=1)
        rows = [{"k": k, "cluster": c, "sums": row.tolist()} for k, table in totals.items() for c, row in enumerate(table)]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("k", pa.int32()), ("cluster", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    parts = points.select("vector").mapInArrow(add, "k int, cluster int, sums array<double>")
    rows = parts.groupBy("k", "cluster").agg(F.array(*[F.sum(axis("sums", i)) for i in range(dim + 2)]).alias("sums")).collect()
    return {(r.k, r.cluster): (int(r.sums[0]), np.array(r.sums[1:-1]), r.sums[-1]) for r in rows}


def compare_cluster_counts(points: DataFrame, counts: Iterable[int], max_iter: int = 20, tol: float = 1e-4, seed: int = 1, dim: int = DIM) -> DataFrame:
    """``k, centroids, wss`` for every number of clusters in ``counts``, trained on all valid points.

    A model with fewer distinct points than ``k`` has a centroid for each of them. No points,
    no rows.
    """
    spark = points.sparkSession
    schema = "k int, centroids array<array<double>>, wss double"
    points = cut_lineage(valid_points(points, dim).select("vector"))
    counts = sorted(set(counts))
    seeds = spread_seeds(points, max(counts, default=0), seed)
    if not seeds:
        return spark.createDataFrame([], schema)
    models = {k: np.array(seeds[:k]) for k in counts}
    moving = set(counts)
    for _ in range(max_iter):
        found = assign_and_sum(points, {k: models[k] for k in moving}, dim)
        for k in sorted(moving):
            new = np.array([found[k, c][1] / found[k, c][0] if found[k, c][0] else v for c, v in enumerate(models[k])])
            step = np.linalg.norm(new - models[k], axis=1).max()
            models[k] = new
            if step <= tol:
                moving.discard(k)
        if not moving:
            break
    cost = assign_and_sum(points, models, dim)
    return spark.createDataFrame([(k, models[k].tolist(), float(sum(cost[k, c][2] for c in range(len(models[k]))))) for k in counts], schema)
