"""Point validation, counts, single-probe searches and centroid labels."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import assert_matches_sql
from pyspark.sql import functions as F

from searchkin.operators import clustering as cl
from searchkin.operators import points as pts
from searchkin.operators import search
from searchkin.plans import points as plans
from searchkin.sources.tables import read_table

CASES = [
    (plans.validate_vectors, plans.VALIDATE_VECTORS_SQL),
    (plans.vector_rejects, plans.VECTOR_REJECTS_SQL),
    (plans.dedupe_by_vector, plans.DEDUPE_BY_VECTOR_SQL),
    (plans.count_points, plans.COUNT_POINTS_SQL),
    (plans.cluster_sizes, plans.CLUSTER_SIZES_SQL),
    (plans.box_search, plans.BOX_SEARCH_SQL),
    (plans.radius_search_l2, plans.RADIUS_SEARCH_L2_SQL),
    (plans.radius_search_l1, plans.RADIUS_SEARCH_L1_SQL),
    (plans.nearest, plans.NEAREST_SQL),
    (plans.k_nearest, plans.K_NEAREST_SQL),
    (plans.k_nearest_where, plans.K_NEAREST_WHERE_SQL),
    (plans.assign_clusters, plans.ASSIGN_CLUSTERS_SQL),
    (plans.probe_cluster_assignment, plans.PROBE_CLUSTER_ASSIGNMENT_SQL),
    (plans.cluster_cost, plans.CLUSTER_COST_SQL),
    (plans.assignment_drift, plans.ASSIGNMENT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


# Small 2-d point set with hand-computed distances from the origin.
SMALL = [("a", [0.0, 0.0], 0), ("b", [3.0, 4.0], 0), ("c", [1.0, 0.0], 1),
         ("d", [0.0, 1.0], 1), ("e", [-2.0, 0.0], 0), ("f", [6.0, 8.0], 2)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "user_id string, vector array<double>, cluster int")


def _ids(df, col="user_id"):
    return [r[col] for r in df.collect()]


def test_k_nearest_ties_and_bounds(small):
    origin = [0.0, 0.0]
    assert _ids(search.k_nearest(small, origin, 1, dim=2)) == ["a"]
    assert _ids(search.k_nearest(small, origin, 2, dim=2).orderBy("rank")) == ["a", "c"]
    assert _ids(search.k_nearest(small, origin, 0, dim=2)) == []
    assert _ids(search.k_nearest(small, origin, 99, dim=2).orderBy("rank")) == ["a", "c", "d", "e", "b", "f"]


def test_k_nearest_where_filters_first(small):
    out = search.k_nearest(small, [0.0, 0.0], 2, where=F.col("cluster") == 0, dim=2).orderBy("rank")
    assert _ids(out) == ["a", "e"]


def test_radius_is_strict(small):
    origin = [0.0, 0.0]
    assert _ids(search.radius_search(small, origin, 0.0, dim=2)) == []
    assert sorted(_ids(search.radius_search(small, origin, 5.0, dim=2))) == ["a", "c", "d", "e"]
    assert sorted(_ids(search.radius_search(small, origin, 6.0, dim=2))) == ["a", "b", "c", "d", "e"]
    assert sorted(_ids(search.radius_search(small, origin, 6.0, "l1", dim=2))) == ["a", "c", "d", "e"]


def test_box_is_closed_and_inverted_box_empty(small):
    assert sorted(_ids(search.box_search(small, [0, 0], [3, 4], dim=2))) == ["a", "b", "c", "d"]
    assert _ids(search.box_search(small, [3, 4], [0, 0], dim=2)) == []


def test_rejects_and_signed_zero(spark):
    rows = [("u1", [1.0]), ("u2", [1.0, float("nan")]), ("u3", [1.0, None]), ("u4", None),
            ("u5", [float("inf"), 0.0]), ("u6", [-0.0, 1.0]), ("u7", [0.0, 1.0])]
    df = spark.createDataFrame(rows, "user_id string, vector array<double>").withColumn("cluster", F.lit(1))
    rej = {r.user_id: (r.reason, r.dim) for r in pts.vector_rejects(df, dim=2).collect()}
    assert rej == {"u1": ("wrong_dim", 1), "u2": ("nan", 2), "u3": ("null_element", 2),
                   "u4": ("null_vector", None), "u5": ("infinite", 2)}
    ded = pts.dedupe_by_vector(df, dim=2).collect()
    assert [(r.user_id, r.group_size) for r in ded] == [("u7", 2)]
    with pytest.raises(Exception, match="invalid vector"):
        pts.validate_vectors(df, dim=2, on_bad="error").collect()


def test_nearest_centroid_ties_to_smaller_cluster(spark):
    model = [(0, (1.0, 0.0)), (1, (-1.0, 0.0))]
    df = spark.createDataFrame([("x", [0.0, 0.0], None), ("y", [0.9, 0.0], None)],
                               "user_id string, vector array<double>, cluster int")
    out = {r.user_id: (r.cluster, r.distance) for r in cl.assign_clusters(df, model, dim=2).collect()}
    assert out == {"x": (0, 1.0), "y": (0, pytest.approx(0.1))}


def _brute_lloyd(vectors, centers, max_iter=20, tol=1e-4):
    centers = [np.array(c) for c in centers]
    it = 0
    for _ in range(max_iter):
        d = np.array([[np.sqrt(((v - c) ** 2).sum()) for c in centers] for v in vectors])
        lab = d.argmin(axis=1)
        it += 1
        moved = 0.0
        new = []
        for j, c in enumerate(centers):
            members = vectors[lab == j]
            if len(members):
                m = members.mean(axis=0)
                moved = max(moved, float(np.sqrt(((m - c) ** 2).sum())))
                new.append(m)
            else:
                new.append(c)
        centers = new
        if moved <= tol:
            break
    return centers, it


def test_refine_clusters_matches_brute_force(spark, sf001):
    out = {r.cluster: r for r in plans.refine_clusters(spark, sf001).collect()}
    points = pts.valid_points(read_table(spark, sf001, "user_points")).collect()
    vectors = np.array([p.vector for p in points])
    start = cl.collect_centroids(read_table(spark, sf001, "centroids"))
    centers, it = _brute_lloyd(vectors, [v for _, v in start])
    assert sum(r.n_users for r in out.values()) == len(vectors)
    for j, c in enumerate(centers):
        assert np.allclose(out[j].centroid, c, atol=1e-9)
        assert out[j].iterations == it


def test_fit_clusters_laws(spark, sf001):
    out = plans.fit_clusters(spark, sf001).collect()
    n_valid = pts.valid_points(read_table(spark, sf001, "user_points")).count()
    assert len(out) == 3 and sum(r.n_users for r in out) == n_valid
    assert all(math.isfinite(r.wss) for r in out)


def test_cluster_users_laws(spark, sf001):
    out = plans.cluster_users(spark, sf001).collect()
    centres = {tuple(r.centroid) for r in out}
    assert len(centres) <= 3
    points = {p.user_id: p.vector for p in pts.valid_points(read_table(spark, sf001, "user_points")).collect()}
    assert {r.user_id for r in out} == set(points)
    by_cluster = {r.cluster: r.centroid for r in out}
    for r in out[:200]:
        v = np.array(points[r.user_id])
        d = {c: float(np.sqrt(((v - np.array(x)) ** 2).sum())) for c, x in by_cluster.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-12


def test_models_of_any_size_label_alike(spark):
    """A model with thousands of centroids, and ties between equal ones."""
    pick = np.random.default_rng(4)
    centers = pick.normal(0, 1, (1500, 6))
    centers[1200] = centers[3]
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cluster int, centroid array<double>")
    vectors = np.concatenate([pick.normal(0, 1, (50, 6)), centers[3:4]])
    points = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(vectors)], "user_id string, vector array<double>")
    found = {int(r.user_id): r.cluster for r in cl.assign_clusters(points, cl.collect_centroids(table)).collect()}
    assert found == {i: int(((centers - v) ** 2).sum(axis=1).argmin()) for i, v in enumerate(vectors)}
