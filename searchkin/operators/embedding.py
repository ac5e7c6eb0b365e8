"""Keyword embeddings and user vectors.

A user's vector is the mean of its keywords' vectors: per axis, the sum of
the vectors of keywords the embedding knows, divided by the number of all its
keywords (unknown ones add nothing but count). No keyword found gives zeros.

The table form here never builds keyword arrays: it joins ``(owner, keyword)``
rows to the embedding table on the word and sums per owner with map-side
partial aggregation, so owners with huge keyword lists cost no more than
their rows. Whether the embedding side is broadcast is left to Spark's size
check (and adaptive execution), since embeddings grow with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM
from searchkin.operators import keywords as kw


def mean_vectors(tokens: DataFrame, keyword_vectors: DataFrame, owner: list[str],
                 word_col: str = "word", dim: int = DIM) -> DataFrame:
    """Mean keyword vector per owner from one row per (owner, keyword occurrence).

    Returns ``owner..., vector, n_keywords, n_known``.
    """
    vecs = keyword_vectors.select(F.col("word").alias(word_col), F.col("vector").alias("_kv"))
    joined = tokens.join(vecs, word_col, "left")
    sums = [F.sum(F.get("_kv", i)).alias(f"_s{i}") for i in range(dim)]
    agg = joined.groupBy(*owner).agg(F.count(F.lit(1)).alias("n_keywords"),
                                     F.count("_kv").alias("n_known"), *sums)
    axes = [F.when(F.col("n_known") > 0, F.col(f"_s{i}") / F.col("n_keywords"))
            .otherwise(F.lit(0.0)) for i in range(dim)]
    return agg.select(*owner, F.array(*axes).alias("vector"),
                      F.col("n_keywords").cast("int").alias("n_keywords"),
                      F.col("n_known").cast("int").alias("n_known"))


def embed_log_users(log: DataFrame, keyword_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Each log user's vector over its distinct queries: ``user_id, vector, n_keywords, n_known``."""
    pairs = kw.distinct_user_keywords(log).select("user_id", F.col("query").alias("word"))
    return mean_vectors(pairs, keyword_vectors, ["user_id"], dim=dim)


def embed_keyword_lists(rows: DataFrame, keyword_vectors: DataFrame, owner: list[str],
                        keywords_col: str = "keywords", dim: int = DIM) -> DataFrame:
    """Vectors of rows holding a keyword array; repeats count, empty arrays give zeros."""
    tokens = rows.select(*owner, F.explode(keywords_col).alias("word"))
    out = mean_vectors(tokens, keyword_vectors, owner, dim=dim)
    empty = (rows.filter(F.size(keywords_col) == 0)
             .select(*owner, F.array(*[F.lit(0.0)] * dim).alias("vector"),
                     F.lit(0).alias("n_keywords"), F.lit(0).alias("n_known")))
    return out.unionByName(empty)


def _mean_axes(vector: str, dim: int) -> list:
    """Mean of each axis, kept within its values, which rounding could otherwise leave."""
    at = [F.get(vector, i) for i in range(dim)]
    return [F.greatest(F.min(x), F.least(F.max(x), F.avg(x))) for x in at]


def extend_vectors(log: DataFrame, keyword_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """The saved vectors and one for each new query, learned from who searched it: ``word, vector, is_new, n_users``.

    A user stands at the mean of its distinct known queries, and a new query at the mean of the
    users who searched it, ``n_users`` of them. Queries that only users without a known query
    searched get no vector. Saved vectors stay as they are.
    """
    pairs = kw.distinct_user_keywords(log).select("user_id", F.col("query").alias("word"))
    saved = keyword_vectors.select("word", "vector")
    users = pairs.join(saved, "word").groupBy("user_id").agg(F.array(*_mean_axes("vector", dim)).alias("vector"))
    new = (pairs.join(saved, "word", "left_anti").join(users, "user_id").groupBy("word")
           .agg(F.array(*_mean_axes("vector", dim)).alias("vector"), F.lit(True).alias("is_new"), F.count("*").alias("n_users")))
    return saved.select("*", F.lit(False).alias("is_new"), F.lit(None).cast("bigint").alias("n_users")).unionByName(new)
