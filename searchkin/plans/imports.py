"""Take a finished clustering run over into the user vector table, from its files alone."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.vectors import vector_key
from searchkin.operators.clustering import Centroids, nearest_centroid
from searchkin.operators.points import valid_points
from searchkin.session import cut_lineage
from searchkin.sources import textfiles as tf
from searchkin.sources import versioned


def run_vectors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id, vector`` of the good assignment lines, and the lines set aside with their ``reason``.

    Malformed lines are set aside, and all lines of a user whose lines give different vectors.
    """
    parsed = cut_lineage(tf.parse_assignment_lines(lines).withColumn("vector", F.when(F.col("reason").isNull(), vector_key("vector"))))
    vectors = parsed.filter("reason is null").select("user_id", "vector").distinct()
    users = vectors.groupBy("user_id").agg(F.count("*").alias("n"), F.first("vector").alias("vector"))
    torn = users.filter("n > 1").select("user_id")
    refused = parsed.filter("reason is not null").select("source_file", "line", "reason")
    conflicts = parsed.filter("reason is null").join(torn, "user_id", "left_semi").select("source_file", "line", F.lit("conflicting_vectors").alias("reason"))
    return users.filter("n = 1").select("user_id", "vector"), refused.unionByName(conflicts)


def merge_run(points: DataFrame, vectors: DataFrame, model: Centroids) -> DataFrame:
    """``user_id, vector, cluster``: the run's vectors, the other users' valid points, all labelled by ``model``."""
    others = valid_points(points).join(vectors, "user_id", "left_anti").select("user_id", "vector")
    return vectors.unionByName(others).withColumn("cluster", nearest_centroid("vector", model)["cluster"])


def import_clustering_run(spark: SparkSession, model_path: str, assignment_path: str, table_path: str) -> DataFrame:
    """Replace the user vector table at ``table_path`` by one that holds the run; returns the new table.

    ``model_path`` is a K-Means model saved by Spark ML, ``assignment_path`` a folder of text
    lines ``user_id [v1,...,v6] cluster``. Readers see the old table until the new one is
    complete, and importing the same run again gives the same rows. Lines set aside are in
    the version's quarantine.
    """
    model = [(i, tuple(float(x) for x in c)) for i, c in enumerate(KMeansModel.load(model_path).clusterCenters())]
    vectors, refused = run_vectors(tf.read_assignment_files(spark, assignment_path))
    merged = merge_run(versioned.read_latest(spark, table_path), vectors, model)
    version = versioned.publish(merged, table_path, quarantine=refused)
    return versioned.read_version(spark, table_path, version)
