"""Keywords closest in meaning: search by the angle between vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, axis, is_valid_vector
from searchkin.operators.neighbours import knn_join
from searchkin.session import cut_lineage

#: Similarities that agree to so many decimals are ties.
DECIMALS = 9


def _dot(a: str, b: str, dim: int):
    return sum((axis(a, i) * axis(b, i) for i in range(dim)), F.lit(0.0))


def related_keywords(vectors: DataFrame, k: int = 5, dim: int = DIM) -> DataFrame:
    """``word, rank, related, similarity``: for each word the ``k`` others at the smallest angle.

    Similarity is the cosine. Ties, up to ``DECIMALS``, go to the smaller word. Words whose
    vector is invalid or all zero take no part.

    Scaled to length 1, vectors at small angles are close, so the exact search for near
    points finds the candidates. A word is done once everything beyond its candidates is
    surely less similar than its last one, ties included; the few others search further.
    """
    length = F.sqrt(_dot("vector", "vector", dim))
    words = vectors.filter(is_valid_vector("vector", dim)).select("word", "vector", length.alias("length")).filter("length > 0")
    words = cut_lineage(words.select("word", F.array(*[axis("vector", i) / F.col("length") for i in range(dim)]).alias("vector")))
    points = words.withColumnRenamed("word", "related")
    open_words, reach, done = words, 2 * k, []
    while not open_words.isEmpty():
        near = knn_join(open_words.withColumn("self", F.col("word")), points, reach, id_col="related", probe_id="word", exclude_col="self", dim=dim)
        pairs = near.select("word", "related", "distance").join(words, "word").join(points.withColumnRenamed("vector", "other"), "related")
        similarity = F.greatest(F.least(_dot("vector", "other", dim), F.lit(1.0)), F.lit(-1.0))
        pairs = pairs.select("word", "related", "distance", similarity.alias("similarity")).withColumn("level", F.round("similarity", DECIMALS))
        of_word = Window.partitionBy("word")
        ranked = pairs.withColumn("rank", F.row_number().over(of_word.orderBy(F.desc("level"), "related")))
        last = F.max(F.when(F.col("rank") == k, F.col("level"))).over(of_word)
        beyond = F.round(1 - F.pow(F.max("distance").over(of_word), F.lit(2.0)) / 2 + 1e-12, DECIMALS)
        ranked = ranked.withColumn("complete", (F.count("*").over(of_word) < reach) | (beyond < last))
        ranked = cut_lineage(ranked.filter(F.col("rank") <= k))
        done.append(ranked.filter("complete").select("word", F.col("rank").cast("int").alias("rank"), "related", "similarity"))
        open_words = cut_lineage(open_words.join(ranked.filter("not complete").select("word").distinct(), "word", "left_semi"))
        reach *= 4
    if not done:
        return vectors.sparkSession.createDataFrame([], "word string, rank int, related string, similarity double")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
