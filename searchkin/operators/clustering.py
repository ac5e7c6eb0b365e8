"""Clustering user vectors: nearest-centroid labels, cost, drift and K-Means.

A cluster model is a table of centroids (``k`` rows). It is read once on
the driver, where training made it, and becomes part of a Column expression:
the nearest centroid is the smallest ``(distance, cluster)`` pair, so ties go to
the smaller cluster. Distances to few centroids are unrolled arithmetic; many
stand in one constant array. Points are never shuffled to be labelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, is_valid_vector, l2, squared_l2, vector_lit
from searchkin.operators.points import valid_points

# Models with more centroids than this are looked up in an array, so that the
# generated code stays small.
MOST_UNROLLED = 64

Centroids = list[tuple[int, tuple[float, ...]]]


def collect_centroids(centroids: DataFrame, dim: int = DIM) -> Centroids:
    """Read a centroid table (``cluster, centroid``) into a sorted list."""
    rows = (centroids.filter(is_valid_vector("centroid", dim))
            .select("cluster", "centroid").collect())
    out = sorted((int(r.cluster), tuple(float(x) for x in r.centroid)) for r in rows)
    if len({c for c, _ in out}) != len(out):
        raise ValueError("centroid table repeats a cluster number")
    if not out:
        raise ValueError("centroid table is empty")
    return out


def _pairs(vector: Column | str, model: Centroids, dim: int):
    return [(c, l2(vector, vector_lit(v), dim)) for c, v in model]


def nearest_centroid(vector: Column | str, model: Centroids, dim: int = DIM) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centroid; ties to the smaller cluster."""
    if len(model) > MOST_UNROLLED:
        centers = F.array(*[F.struct(F.lit(c).alias("cluster"), vector_lit(v).alias("at")) for c, v in model])
        return F.array_min(F.transform(centers, lambda x: F.struct(l2(vector, x["at"], dim).alias("distance"), x["cluster"].alias("cluster"))))
    cands = [F.struct(d.alias("distance"), F.lit(c).alias("cluster"))
             for c, d in _pairs(vector, model, dim)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def centroid_distance(vector: Column | str, cluster: Column | str, model: Centroids,
                      dim: int = DIM) -> Column:
    """L2 distance from ``vector`` to the centroid numbered ``cluster`` (null if none)."""
    cluster = F.col(cluster) if isinstance(cluster, str) else cluster
    out = None
    for c, d in _pairs(vector, model, dim):
        out = F.when(cluster == c, d) if out is None else out.when(cluster == c, d)
    return out


def centroid_of(cluster: Column | str, model: Centroids) -> Column:
    """The centroid vector numbered ``cluster`` as an array column."""
    cluster = F.col(cluster) if isinstance(cluster, str) else cluster
    out = None
    for c, v in model:
        out = F.when(cluster == c, vector_lit(v)) if out is None else out.when(cluster == c, vector_lit(v))
    return out


def assign_clusters(points: DataFrame, model: Centroids, dim: int = DIM,
                    id_col: str = "user_id") -> DataFrame:
    """Label each valid point with its nearest centroid and the distance to it."""
    best = nearest_centroid("vector", model, dim)
    return (valid_points(points, dim)
            .select(id_col, best.alias("best"))
            .select(id_col, F.col("best.cluster").alias("cluster"),
                    F.col("best.distance").alias("distance")))


def assignment_drift(points: DataFrame, model: Centroids, dim: int = DIM) -> DataFrame:
    """Points whose stored label is null or not their nearest centroid."""
    best = nearest_centroid("vector", model, dim)
    return (valid_points(points, dim)
            .select("user_id", F.col("cluster").alias("stored"), "vector", best.alias("best"))
            .filter(F.col("stored").isNull() | (F.col("stored") != F.col("best.cluster")))
            .select("user_id", "stored", F.col("best.cluster").alias("nearest"),
                    centroid_distance("vector", "stored", model, dim).alias("stored_distance"),
                    F.col("best.distance").alias("nearest_distance")))


def mean_vector(vectors: DataFrame, dim: int = DIM) -> tuple[int, list[float] | None]:
    """Count and per-axis mean of a valid vector column (one aggregate row)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.get("vector", i)).alias(f"m{i}") for i in range(dim)]
    row = vectors.agg(*aggs).first()
    if not row["n"]:
        return 0, None
    return int(row["n"]), [float(row[f"m{i}"]) for i in range(dim)]


def cluster_cost(points: DataFrame, model: Centroids, dim: int = DIM) -> DataFrame:
    """Within-cluster (wss) and total (tss) sums of squares and their ratio.

    Points are assigned to their nearest centroid, ignoring stored labels.
    Two passes: the mean of all points first (one aggregate row), then both
    sums in one scan.
    """
    pts = valid_points(points, dim).select("vector")
    n, mean = mean_vector(pts, dim)
    best = nearest_centroid("vector", model, dim)
    spark = points.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, 0.0, 0.0, None)],
                                     "n_points bigint, wss double, tss double, ratio double")
    return (pts.select(F.pow(best["distance"], 2).alias("w"),
                       squared_l2("vector", vector_lit(mean), dim).alias("t"))
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum("w").alias("wss"), F.sum("t").alias("tss"))
            .withColumn("ratio", F.col("wss") / F.col("tss")))


def lloyd_step(points: DataFrame, model: Centroids, dim: int = DIM) -> dict[int, tuple[int, list[float]]]:
    """One Lloyd assignment: per cluster, the point count and the mean vector."""
    best = nearest_centroid("vector", model, dim)
    rows = (points.select(best["cluster"].alias("c"), "vector")
            .groupBy("c")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(F.get("vector", i)).alias(f"s{i}") for i in range(dim)])
            .collect())
    return {int(r.c): (int(r.n), [float(r[f"s{i}"]) / r.n for i in range(dim)]) for r in rows}


def refine_clusters(points: DataFrame, model: Centroids, dim: int = DIM,
                    max_iter: int = 20, tol: float = 1e-4) -> tuple[Centroids, int]:
    """Lloyd iterations from ``model`` until no centroid moves more than ``tol``.

    Each iteration is one distributed aggregation returning ``k`` rows. A
    centroid with no points stays where it is. Returns the final centroids and
    the number of iterations run.
    """
    pts = valid_points(points, dim).select("vector").persist()
    try:
        current = list(model)
        iterations = 0
        for _ in range(max_iter):
            stats = lloyd_step(pts, current, dim)
            iterations += 1
            moved = 0.0
            nxt = []
            for c, v in current:
                if c in stats:
                    new = tuple(stats[c][1])
                    moved = max(moved, sum((a - b) ** 2 for a, b in zip(new, v)) ** 0.5)
                    nxt.append((c, new))
                else:
                    nxt.append((c, v))
            current = nxt
            if moved <= tol:
                break
        return current, iterations
    finally:
        pts.unpersist()


def cluster_summary(points: DataFrame, model: Centroids, dim: int = DIM) -> DataFrame:
    """Per centroid: points nearest to it and their summed squared distance."""
    spark = points.sparkSession
    best = nearest_centroid("vector", model, dim)
    stats = (valid_points(points, dim)
             .select(best.alias("b"))
             .groupBy(F.col("b.cluster").alias("cluster"))
             .agg(F.count(F.lit(1)).alias("n_users"),
                  F.sum(F.pow(F.col("b.distance"), 2)).alias("wss")))
    table = spark.createDataFrame([(c, list(v)) for c, v in model],
                                  "cluster int, centroid array<double>")
    return (table.join(stats, "cluster", "left")
            .select("cluster", "centroid",
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
                    F.coalesce("wss", F.lit(0.0)).alias("wss")))


def centroid_table(spark, model: Centroids) -> DataFrame:
    return spark.createDataFrame([(c, list(v)) for c, v in model],
                                 "cluster int, centroid array<double>")


def fit_kmeans(points: DataFrame, k: int = 3, max_iter: int = 20, tol: float = 1e-4,
               seed: int = 1, init_mode: str = "k-means||", init_steps: int = 2,
               dim: int = DIM):
    """Train MLlib K-Means (Euclidean) on every valid point, repeats included.

    Returns the fitted ``KMeansModel`` and its centroids as a sorted list.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = valid_points(points, dim).select(array_to_vector("vector").alias("features"))
    km = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode=init_mode,
                initSteps=init_steps, distanceMeasure="euclidean",
                featuresCol="features", predictionCol="prediction")
    model = km.fit(data)
    centers = [(i, tuple(float(x) for x in c)) for i, c in enumerate(model.clusterCenters())]
    return model, centers


def label_with_model(points: DataFrame, model: Centroids, dim: int = DIM) -> DataFrame:
    """Each valid point with its nearest centroid's number and vector."""
    best = nearest_centroid("vector", model, dim)
    return (valid_points(points, dim)
            .select("user_id", best["cluster"].alias("cluster"))
            .withColumn("centroid", centroid_of("cluster", model)))


def probe_points(values: Sequence[float]) -> Column:
    return vector_lit(values)
