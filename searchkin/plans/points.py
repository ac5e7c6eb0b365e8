"""Named jobs over the user vector table: validation, counts, searches, labels.

The ``*_SQL`` constants state each result in DuckDB SQL over views named
after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM
from searchkin.operators import cluster_counts
from searchkin.operators import clustering as cl
from searchkin.operators import points as pts
from searchkin.operators import search
from searchkin.sources.tables import read_table

# Probe of the k-nearest demo: the centre of the space, 0.5 on every axis.
CENTRE_PROBE = [0.5] * DIM


def _sql_sq(a: str, b: str) -> str:
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, DIM + 1))


def _sql_l2(a: str, b: str) -> str:
    return f"sqrt({_sql_sq(a, b)})"


def _sql_l1(a: str, b: str) -> str:
    return " + ".join(f"abs({a}[{i}] - {b}[{i}])" for i in range(1, DIM + 1))


def _sql_valid(v: str) -> str:
    return (f"({v} IS NOT NULL AND len({v}) = {DIM} AND "
            f"len(list_filter({v}, lambda x: x IS NOT NULL AND isfinite(x))) = {DIM})")


def _sql_key(v: str) -> str:
    return f"list_transform({v}, lambda x: x + 0.0)"


_POINTS_SQL = f"points AS (SELECT * FROM user_points WHERE {_sql_valid('vector')})"


def _centroid(spark: SparkSession, data_dir: str, cluster: int) -> list[float]:
    model = dict(cl.collect_centroids(read_table(spark, data_dir, "centroids")))
    return list(model[cluster])


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User points whose vector has 6 finite coordinates, unchanged."""
    return pts.validate_vectors(read_table(spark, data_dir, "user_points"), on_bad="drop")


VALIDATE_VECTORS_SQL = f"WITH {_POINTS_SQL} SELECT user_id, vector, cluster FROM points"


def vector_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User points failing validation, with the first failing check."""
    return pts.vector_rejects(read_table(spark, data_dir, "user_points"))


VECTOR_REJECTS_SQL = f"""
SELECT user_id,
  CASE WHEN vector IS NULL THEN 'null_vector'
       WHEN len(vector) <> {DIM} THEN 'wrong_dim'
       WHEN len(list_filter(vector, lambda x: x IS NULL)) > 0 THEN 'null_element'
       WHEN len(list_filter(vector, lambda x: isnan(x))) > 0 THEN 'nan'
       ELSE 'infinite' END AS reason,
  len(vector)::INTEGER AS dim
FROM user_points WHERE NOT coalesce({_sql_valid('vector')}, false)
"""


def dedupe_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user per distinct vector (the greatest id) and the group size."""
    return pts.dedupe_by_vector(read_table(spark, data_dir, "user_points"))


DEDUPE_BY_VECTOR_SQL = f"""
WITH {_POINTS_SQL},
g AS (SELECT {_sql_key('vector')} AS k, max(user_id) AS user_id, count(*) AS group_size
      FROM points GROUP BY k)
SELECT p.user_id, p.vector, p.cluster, g.group_size FROM g JOIN points p USING (user_id)
"""


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points and distinct valid vectors."""
    return pts.count_points(read_table(spark, data_dir, "user_points"))


COUNT_POINTS_SQL = f"""
WITH {_POINTS_SQL}
SELECT count(*) AS n_points, count(DISTINCT {_sql_key('vector')}) AS n_distinct_vectors FROM points
"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and distinct vectors per stored cluster label."""
    return pts.cluster_sizes(read_table(spark, data_dir, "user_points"))


CLUSTER_SIZES_SQL = f"""
WITH {_POINTS_SQL}
SELECT cluster, count(*) AS n_users, count(DISTINCT {_sql_key('vector')}) AS n_vectors
FROM points GROUP BY cluster
"""


def box_search(spark: SparkSession, data_dir: str, half_width: float = 0.02) -> DataFrame:
    """Users inside the closed box [-0.02, 0.02] on every axis."""
    return search.box_search(read_table(spark, data_dir, "user_points"),
                             [-half_width] * DIM, [half_width] * DIM)


BOX_SEARCH_SQL = f"""
WITH {_POINTS_SQL}
SELECT user_id, vector, cluster FROM points
WHERE list_min(vector) >= -0.02 AND list_max(vector) <= 0.02
"""


def radius_search_l2(spark: SparkSession, data_dir: str, r: float = 0.02) -> DataFrame:
    """Users strictly within L2 radius 0.02 of the cluster-0 centroid."""
    probe = _centroid(spark, data_dir, 0)
    return search.radius_search_l2(read_table(spark, data_dir, "user_points"), probe, r)


RADIUS_SEARCH_L2_SQL = f"""
WITH {_POINTS_SQL},
c AS (SELECT centroid FROM centroids WHERE cluster = 0),
d AS (SELECT user_id, {_sql_l2('vector', 'centroid')} AS distance FROM points, c)
SELECT user_id, distance FROM d WHERE distance < 0.02
"""


def radius_search_l1(spark: SparkSession, data_dir: str, r: float = 0.04) -> DataFrame:
    """Users strictly within L1 radius 0.04 of the cluster-0 centroid."""
    probe = _centroid(spark, data_dir, 0)
    return search.radius_search_l1(read_table(spark, data_dir, "user_points"), probe, r)


RADIUS_SEARCH_L1_SQL = f"""
WITH {_POINTS_SQL},
c AS (SELECT centroid FROM centroids WHERE cluster = 0),
d AS (SELECT user_id, {_sql_l1('vector', 'centroid')} AS distance FROM points, c)
SELECT user_id, distance FROM d WHERE distance < 0.04
"""


def nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user nearest to the cluster-1 centroid."""
    probe = _centroid(spark, data_dir, 1)
    return search.nearest(read_table(spark, data_dir, "user_points"), probe)


NEAREST_SQL = f"""
WITH {_POINTS_SQL},
c AS (SELECT centroid FROM centroids WHERE cluster = 1)
SELECT user_id, {_sql_l2('vector', 'centroid')} AS distance, cluster FROM points, c
ORDER BY distance, user_id LIMIT 1
"""


def k_nearest(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The two users nearest to the centre probe, nearest first."""
    return search.k_nearest(read_table(spark, data_dir, "user_points"), CENTRE_PROBE, k) \
        .select("rank", "user_id", "distance")


_CENTRE = "([" + ", ".join(["0.5"] * DIM) + "]::DOUBLE[])"

K_NEAREST_SQL = f"""
WITH {_POINTS_SQL},
d AS (SELECT user_id, {_sql_l2('vector', _CENTRE)} AS distance FROM points)
SELECT (row_number() OVER (ORDER BY distance, user_id))::INTEGER AS rank, user_id, distance
FROM d ORDER BY distance, user_id LIMIT 2
"""


def k_nearest_where(spark: SparkSession, data_dir: str, k: int = 5, cluster: int = 1) -> DataFrame:
    """The five cluster-1 users nearest to the centre probe."""
    return search.k_nearest(read_table(spark, data_dir, "user_points"), CENTRE_PROBE, k,
                            where=F.col("cluster") == cluster) \
        .select("rank", "user_id", "distance")


K_NEAREST_WHERE_SQL = f"""
WITH {_POINTS_SQL},
d AS (SELECT user_id, {_sql_l2('vector', _CENTRE)} AS distance FROM points WHERE cluster = 1)
SELECT (row_number() OVER (ORDER BY distance, user_id))::INTEGER AS rank, user_id, distance
FROM d ORDER BY distance, user_id LIMIT 5
"""


_NEAREST_CENTROID_SQL = f"""
lab AS (
  SELECT p.*, c.cluster AS c_cluster, {_sql_l2('p.vector', 'c.centroid')} AS c_distance,
         row_number() OVER (PARTITION BY p.rowid_ ORDER BY {_sql_l2('p.vector', 'c.centroid')}, c.cluster) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM src) p, centroids c
)"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid user point labelled with its nearest saved centroid."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    return cl.assign_clusters(read_table(spark, data_dir, "user_points"), model)


ASSIGN_CLUSTERS_SQL = f"""
WITH {_POINTS_SQL}, src AS (SELECT * FROM points), {_NEAREST_CENTROID_SQL}
SELECT user_id, c_cluster AS cluster, c_distance AS distance FROM lab WHERE rn = 1
"""


def probe_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid probe labelled with its nearest saved centroid."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    return cl.assign_clusters(read_table(spark, data_dir, "probes"), model, id_col="probe_id")


PROBE_CLUSTER_ASSIGNMENT_SQL = f"""
WITH src AS (SELECT * FROM probes WHERE {_sql_valid('vector')}), {_NEAREST_CENTROID_SQL}
SELECT probe_id, c_cluster AS cluster, c_distance AS distance FROM lab WHERE rn = 1
"""


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster and total sums of squares under the saved centroids."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    return cl.cluster_cost(read_table(spark, data_dir, "user_points"), model)


CLUSTER_COST_SQL = f"""
WITH {_POINTS_SQL}, src AS (SELECT * FROM points), {_NEAREST_CENTROID_SQL},
m AS (SELECT [{", ".join(f"avg(vector[{i}])" for i in range(1, DIM + 1))}] AS mean FROM points),
s AS (SELECT count(*) AS n_points, sum(c_distance * c_distance) AS wss,
             sum({_sql_sq('vector', 'mean')}) AS tss FROM lab, m WHERE rn = 1)
SELECT n_points, wss, tss, wss / tss AS ratio FROM s
"""


def assignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored label is not their nearest saved centroid."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    return cl.assignment_drift(read_table(spark, data_dir, "user_points"), model)


ASSIGNMENT_DRIFT_SQL = f"""
WITH {_POINTS_SQL}, src AS (SELECT * FROM points), {_NEAREST_CENTROID_SQL}
SELECT l.user_id, l.cluster AS stored, l.c_cluster AS nearest,
       (SELECT {_sql_l2('l.vector', 'c.centroid')} FROM centroids c WHERE c.cluster = l.cluster) AS stored_distance,
       l.c_distance AS nearest_distance
FROM lab l WHERE rn = 1 AND (l.cluster IS NULL OR l.cluster <> l.c_cluster)
"""


def refine_clusters(spark: SparkSession, data_dir: str, max_iter: int = 20,
                    tol: float = 1e-4) -> DataFrame:
    """Lloyd iterations from the saved centroids until they settle."""
    points = read_table(spark, data_dir, "user_points")
    start = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    final, iterations = cl.refine_clusters(points, start, max_iter=max_iter, tol=tol)
    return (cl.cluster_summary(points, final)
            .withColumn("iterations", F.lit(iterations).cast("int")))


def fit_clusters(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train K-Means (k=3, seed 1) on all valid user vectors and save the model."""
    from searchkin.session import new_work_dir
    from searchkin.sources.models import ClusterModel

    points = read_table(spark, data_dir, "user_points")
    _, centers = cl.fit_kmeans(points)
    ClusterModel(centers).save(spark, model_dir or new_work_dir(spark, "fit_clusters"))
    return cl.cluster_summary(points, centers)


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train K-Means and label every valid user with its cluster and centroid."""
    points = read_table(spark, data_dir, "user_points")
    _, centers = cl.fit_kmeans(points)
    return cl.label_with_model(points, centers)


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly 2 to 8 groups of users fit, to choose how many to keep."""
    return cluster_counts.compare_cluster_counts(read_table(spark, data_dir, "user_points"), range(2, 9))
