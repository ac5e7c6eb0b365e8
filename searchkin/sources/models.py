"""Saving and reloading the two models: keyword embedding and cluster centroids.

A model folder holds a ``metadata`` folder (one JSON line: kind, format
version, sizes) and a Parquet table of the weights. Both are written through
Spark, so the folder can live on any file system Spark reaches. Saving never
replaces an existing model unless ``overwrite=True``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, is_valid_vector

FORMAT_VERSION = 1


def _write_metadata(spark: SparkSession, path: str, meta: dict, mode: str) -> None:
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string")
     .coalesce(1).write.mode(mode).text(f"{path}/metadata"))


def _read_metadata(spark: SparkSession, path: str, kind: str) -> dict:
    row = spark.read.text(f"{path}/metadata").first()
    if row is None:
        raise ValueError(f"no model metadata under {path}")
    meta = json.loads(row.value)
    if meta.get("kind") != kind:
        raise ValueError(f"{path} holds a {meta.get('kind')!r} model, not {kind!r}")
    return meta


class KeywordEmbedding:
    """A vector per keyword, as a table ``word string, vector array<double>``.

    Weights are stored as float32, the precision a trained Word2Vec model has,
    so vectors that are float32 values come back bit for bit.
    """

    kind = "keyword_embedding"

    def __init__(self, vectors: DataFrame, vector_size: int = DIM):
        self.vectors = vectors.select("word", F.col("vector").cast("array<double>").alias("vector"))
        self.vector_size = vector_size

    @classmethod
    def from_word2vec(cls, model) -> "KeywordEmbedding":
        """Wrap a fitted ``pyspark.ml.feature.Word2VecModel``."""
        from pyspark.ml.functions import vector_to_array

        table = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
        return cls(table, model.getOrDefault("vectorSize"))

    def save(self, path: str, overwrite: bool = False) -> None:
        spark = self.vectors.sparkSession
        mode = "overwrite" if overwrite else "errorifexists"
        bad = self.vectors.filter(~is_valid_vector("vector", self.vector_size)).limit(1).count()
        if bad:
            raise ValueError("embedding holds a vector of the wrong size or a non-finite value")
        (self.vectors.select("word", F.col("vector").cast("array<float>").alias("vector"))
         .write.mode(mode).parquet(f"{path}/vectors"))
        _write_metadata(spark, path, {"kind": self.kind, "format": FORMAT_VERSION,
                                      "vector_size": self.vector_size}, mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeywordEmbedding":
        meta = _read_metadata(spark, path, cls.kind)
        vectors = spark.read.schema("word string, vector array<float>").parquet(f"{path}/vectors")
        return cls(vectors, int(meta["vector_size"]))


class ClusterModel:
    """K-Means centroids: ``k`` rows of ``cluster int, centroid array<double>``."""

    kind = "cluster_model"

    def __init__(self, centers: list[tuple[int, tuple[float, ...]]]):
        self.centers = sorted((int(c), tuple(float(x) for x in v)) for c, v in centers)
        dims = {len(v) for _, v in self.centers}
        if len(dims) != 1:
            raise ValueError("centroids differ in length")
        self.dim = dims.pop()

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(c, list(v)) for c, v in self.centers],
                                     "cluster int, centroid array<double>")

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        mode = "overwrite" if overwrite else "errorifexists"
        self.table(spark).coalesce(1).write.mode(mode).parquet(f"{path}/centroids")
        _write_metadata(spark, path, {"kind": self.kind, "format": FORMAT_VERSION,
                                      "k": len(self.centers), "dim": self.dim}, mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        from searchkin.operators.clustering import collect_centroids

        meta = _read_metadata(spark, path, cls.kind)
        table = spark.read.schema("cluster int, centroid array<double>").parquet(f"{path}/centroids")
        model = cls(collect_centroids(table, int(meta["dim"])))
        if len(model.centers) != int(meta["k"]):
            raise ValueError("cluster model is incomplete")
        return model
