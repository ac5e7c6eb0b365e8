"""Named neighbour jobs: k nearest, radius and box joins, lookups, similar users.

``*_SQL`` constants state the exact results in DuckDB SQL (as plain nested
loops, fine for test-sized tables); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM
from searchkin.operators import embedding as emb
from searchkin.operators import keywords as kw
from searchkin.operators import neighbours as nb
from searchkin.operators import pipeline
from searchkin.operators import recommendations as rec
from searchkin.plans.keywords import _GOOD_LINES_SQL
from searchkin.plans.points import _POINTS_SQL, _sql_key, _sql_l1, _sql_l2, _sql_valid
from searchkin.sources import textfiles as tf
from searchkin.sources.tables import read_table

_PROBES_SQL = f"pr AS (SELECT * FROM probes WHERE {_sql_valid('vector')})"


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "probes"), read_table(spark, data_dir, "user_points")


def knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every probe, the five nearest users by L2."""
    probes, points = _tables(spark, data_dir)
    return nb.knn_join(probes, points, k)


KNN_JOIN_SQL = f"""
WITH {_POINTS_SQL}, {_PROBES_SQL},
d AS (SELECT pr.probe_id, p.user_id, {_sql_l2('pr.vector', 'p.vector')} AS distance FROM pr, points p),
r AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, user_id) AS rank FROM d)
SELECT probe_id, rank::INTEGER AS rank, user_id, distance FROM r WHERE rank <= 5
"""


def knn_join_where(spark: SparkSession, data_dir: str, k: int = 5, cluster: int = 2) -> DataFrame:
    """For every probe, the five nearest users of cluster 2."""
    probes, points = _tables(spark, data_dir)
    return nb.knn_join(probes, points.filter(F.col("cluster") == cluster), k)


KNN_JOIN_WHERE_SQL = KNN_JOIN_SQL.replace("FROM pr, points p)", "FROM pr, points p WHERE p.cluster = 2)")


def knn_self_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every user, the five nearest other users."""
    return nb.knn_self_join(read_table(spark, data_dir, "user_points"), k)


KNN_SELF_JOIN_SQL = f"""
WITH {_POINTS_SQL},
d AS (SELECT a.user_id, b.user_id AS neighbour_id, {_sql_l2('a.vector', 'b.vector')} AS distance
      FROM points a, points b WHERE a.user_id <> b.user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, neighbour_id) AS rank FROM d)
SELECT user_id, rank::INTEGER AS rank, neighbour_id, distance FROM r WHERE rank <= 5
"""


def cluster_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every labelled user, the three nearest other users of its cluster."""
    points = read_table(spark, data_dir, "user_points").filter(F.col("cluster").isNotNull())
    return (nb.knn_self_join(points, k, partition_cols=["cluster"])
            .select("user_id", "cluster", "rank", "neighbour_id", "distance"))


CLUSTER_NEIGHBOURS_SQL = f"""
WITH {_POINTS_SQL},
d AS (SELECT a.user_id, a.cluster, b.user_id AS neighbour_id, {_sql_l2('a.vector', 'b.vector')} AS distance
      FROM points a, points b
      WHERE a.user_id <> b.user_id AND a.cluster = b.cluster),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, neighbour_id) AS rank FROM d)
SELECT user_id, cluster, rank::INTEGER AS rank, neighbour_id, distance FROM r WHERE rank <= 3
"""


def radius_join_l2(spark: SparkSession, data_dir: str, r: float = 0.01) -> DataFrame:
    """All (probe, user) pairs with L2 distance below 0.01."""
    probes, points = _tables(spark, data_dir)
    return nb.radius_join(probes, points, r, "l2")


RADIUS_JOIN_L2_SQL = f"""
WITH {_POINTS_SQL}, {_PROBES_SQL},
d AS (SELECT pr.probe_id, p.user_id, {_sql_l2('pr.vector', 'p.vector')} AS distance FROM pr, points p)
SELECT * FROM d WHERE distance < 0.01
"""


def radius_join_l1(spark: SparkSession, data_dir: str, r: float = 0.02) -> DataFrame:
    """All (probe, user) pairs with L1 distance below 0.02."""
    probes, points = _tables(spark, data_dir)
    return nb.radius_join(probes, points, r, "l1")


RADIUS_JOIN_L1_SQL = f"""
WITH {_POINTS_SQL}, {_PROBES_SQL},
d AS (SELECT pr.probe_id, p.user_id, {_sql_l1('pr.vector', 'p.vector')} AS distance FROM pr, points p)
SELECT * FROM d WHERE distance < 0.02
"""


def radius_self_join_l2(spark: SparkSession, data_dir: str, r: float = 0.01) -> DataFrame:
    """All unordered user pairs with L2 distance below 0.01."""
    return nb.radius_self_join(read_table(spark, data_dir, "user_points"), r)


RADIUS_SELF_JOIN_L2_SQL = f"""
WITH {_POINTS_SQL},
d AS (SELECT a.user_id AS user_a, b.user_id AS user_b, {_sql_l2('a.vector', 'b.vector')} AS distance
      FROM points a, points b WHERE a.user_id < b.user_id)
SELECT * FROM d WHERE distance < 0.01
"""


def radius_neighbour_counts(spark: SparkSession, data_dir: str, r: float = 0.01) -> DataFrame:
    """Per user: other users within L2 0.01 and users at the same vector."""
    return nb.radius_neighbour_counts(read_table(spark, data_dir, "user_points"), r)


RADIUS_NEIGHBOUR_COUNTS_SQL = f"""
WITH {_POINTS_SQL}
SELECT a.user_id,
       count(b.user_id) FILTER (WHERE {_sql_l2('a.vector', 'b.vector')} < 0.01) AS n_within,
       count(b.user_id) FILTER (WHERE {_sql_key('a.vector')} = {_sql_key('b.vector')}) AS n_same
FROM points a LEFT JOIN points b ON a.user_id <> b.user_id
GROUP BY a.user_id
"""


def box_join(spark: SparkSession, data_dir: str, half_width: float = 0.005) -> DataFrame:
    """For every probe, the users inside a closed box of half-width 0.005."""
    probes, points = _tables(spark, data_dir)
    return nb.box_join(probes, points, half_width)


BOX_JOIN_SQL = f"""
WITH {_POINTS_SQL}, {_PROBES_SQL}
SELECT pr.probe_id, p.user_id FROM pr, points p
WHERE {" AND ".join(f"p.vector[{i}] BETWEEN pr.vector[{i}] - 0.005 AND pr.vector[{i}] + 0.005" for i in range(1, DIM + 1))}
"""


def lookup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users stored at exactly each probe's vector, or a null row for a miss."""
    return nb.lookup_points(*_tables(spark, data_dir))


LOOKUP_POINTS_SQL = f"""
WITH {_POINTS_SQL}, {_PROBES_SQL}
SELECT pr.probe_id, p.user_id, p.cluster FROM pr LEFT JOIN points p
  ON {_sql_key('pr.vector')} = {_sql_key('p.vector')}
"""


def approx_knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fast approximate five nearest users per probe (one grid pass per probe)."""
    probes, points = _tables(spark, data_dir)
    return nb.knn_join(probes, points, k, exact=False)


def approx_radius_join(spark: SparkSession, data_dir: str, r: float = 0.01) -> DataFrame:
    """(probe, user) pairs within L2 0.01; the grid join is exact and one pass."""
    probes, points = _tables(spark, data_dir)
    return nb.radius_join(probes, points, r, "l2")


def profile_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each profile line embedded with saved vectors, and its five nearest other users."""
    profiles = tf.read_profiles(read_table(spark, data_dir, "profile_lines"))
    vectors = emb.embed_keyword_lists(profiles, read_table(spark, data_dir, "keyword_vectors"),
                                      ["line_id", "user_id"])
    probes = vectors.select("line_id", F.col("user_id").alias("owner"), "vector")
    out = nb.knn_join(probes, read_table(spark, data_dir, "user_points"), k,
                      probe_id="line_id", exclude_col="owner")
    return out.select("line_id", "rank", F.col("user_id").alias("neighbour_id"), "distance")


def similar_users_fixed_embedding(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each log user's five nearest other users under the saved keyword vectors."""
    users = emb.embed_log_users(read_table(spark, data_dir, "search_log"),
                                read_table(spark, data_dir, "keyword_vectors"))
    return nb.knn_self_join(users.select("user_id", "vector"), k)


def similar_users(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 20181117) -> DataFrame:
    """The whole flow: log to profiles, learned vectors, clusters, nearest users."""
    return pipeline.similar_users(read_table(spark, data_dir, "search_log"), k=k, seed=seed)


def recommend_queries(spark: SparkSession, data_dir: str, k: int = 5, n: int = 10) -> DataFrame:
    """For every user, up to ``n`` queries that its ``k`` nearest users searched and it did not."""
    pairs = kw.distinct_user_keywords(read_table(spark, data_dir, "search_log"))
    return rec.recommend_queries(knn_self_join(spark, data_dir, k), pairs, n)


RECOMMEND_QUERIES_SQL = f"""
WITH near AS ({KNN_SELF_JOIN_SQL}), {_GOOD_LINES_SQL},
votes AS (SELECT n.user_id, p.query, count(*) AS n_neighbours, min(n.rank) AS place
          FROM near n JOIN pairs p ON p.user_id = n.neighbour_id GROUP BY n.user_id, p.query),
new AS (SELECT * FROM votes v WHERE NOT EXISTS
        (SELECT 1 FROM pairs p WHERE p.user_id = v.user_id AND p.query = v.query)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_neighbours DESC, place, query) AS rank FROM new)
SELECT user_id, rank::INTEGER AS rank, query, n_neighbours::INTEGER AS n_neighbours FROM r WHERE rank <= 10
"""
