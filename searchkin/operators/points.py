"""Point tables: rows of ``user_id, vector, cluster`` keyed by vector.

A vector is valid when it is non-null, has ``dim`` elements and every element
is non-null and finite. Vectors are compared by value with ``-0.0`` equal to
``0.0`` (see :func:`searchkin.functions.vectors.vector_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, is_valid_vector, reject_reason, vector_key

ON_BAD = ("drop", "error")


def valid_points(points: DataFrame, dim: int = DIM, vector_col: str = "vector") -> DataFrame:
    """Rows of ``points`` whose vector is valid, unchanged."""
    return points.filter(is_valid_vector(vector_col, dim))


def validate_vectors(points: DataFrame, dim: int = DIM, on_bad: str = "drop",
                     vector_col: str = "vector") -> DataFrame:
    """Keep rows with a valid vector; ``on_bad="error"`` fails on the first bad row."""
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    if on_bad == "drop":
        return valid_points(points, dim, vector_col)
    reason = reject_reason(vector_col, dim)
    message = F.concat(F.lit("invalid vector: "), reason)
    return points.filter(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def vector_rejects(points: DataFrame, dim: int = DIM, id_col: str = "user_id",
                   vector_col: str = "vector") -> DataFrame:
    """Every row with an invalid vector, its first failing check and its length."""
    v = F.col(vector_col)
    return (points.withColumn("reason", reject_reason(v, dim))
            .filter(F.col("reason").isNotNull())
            .select(id_col, "reason",
                    F.when(v.isNull(), F.lit(None)).otherwise(F.size(v))
                    .cast("int").alias("dim")))


def dedupe_by_vector(points: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per distinct valid vector: the greatest user id and its own row.

    ``group_size`` counts the users sharing the vector. The aggregation is
    partial on the map side, so a vector shared by a large share of all users
    costs one small buffer per task.
    """
    best = F.max(F.struct("user_id", "vector", "cluster"))
    return (valid_points(points, dim)
            .groupBy(vector_key("vector", dim).alias("_key"))
            .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("best.user_id", "best.vector", "best.cluster", "group_size"))


def count_points(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Number of valid points and of distinct valid vectors."""
    return (valid_points(points, dim)
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_distinct(vector_key("vector", dim)).alias("n_distinct_vectors")))


def cluster_sizes(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Per stored cluster label (null included): users and distinct vectors."""
    return (valid_points(points, dim)
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.count_distinct(vector_key("vector", dim)).alias("n_vectors")))
