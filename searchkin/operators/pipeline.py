"""The end-to-end flow: search log to each user's most similar users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.operators import clustering as cl
from searchkin.operators import embedding as emb
from searchkin.operators import keywords as kw
from searchkin.operators import neighbours as nb
from searchkin.operators.training import fit_keyword_vectors
from searchkin.session import cut_lineage


def similar_users(log: DataFrame, k: int = 5, seed: int = 20181117, clusters: int = 3) -> DataFrame:
    """Each user's ``k`` nearest other users by learned search behaviour.

    Takes each user's distinct queries by first occurrence, learns keyword
    vectors from those that stand together, embeds every user as the mean of
    its keywords' vectors, labels users with K-Means (``clusters`` groups, seed 1) and joins
    each user to its ``k`` nearest others by L2. Users with identical profiles
    are each other's neighbours at distance 0. Returns ``user_id, cluster,
    rank, neighbour_id, neighbour_cluster, distance``.
    """
    pairs = cut_lineage(kw.distinct_user_keywords(log).select("user_id", "query", "first_seq"))
    vectors = fit_keyword_vectors(pairs.toDF("owner", "word", "position"), seed)
    tokens = pairs.select("user_id", F.col("query").alias("word"))
    users = cut_lineage(emb.mean_vectors(tokens, vectors, ["user_id"]).select("user_id", "vector"))
    _, centers = cl.fit_kmeans(users, k=clusters)
    labelled = users.withColumn("cluster", cl.nearest_centroid("vector", centers)["cluster"])
    near = nb.knn_self_join(labelled, k)
    labels = labelled.select("user_id", "cluster")
    return (near.join(labels, "user_id")
            .join(labels.select(F.col("user_id").alias("neighbour_id"),
                                F.col("cluster").alias("neighbour_cluster")), "neighbour_id")
            .select("user_id", "cluster", "rank", "neighbour_id", "neighbour_cluster", "distance"))
