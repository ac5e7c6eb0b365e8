"""Neighbour joins against nested-loop DuckDB statements and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import assert_matches_sql, assert_same_rows, duck
from pyspark.sql import functions as F

from searchkin.operators import neighbours as nb
from searchkin.plans import embedding as embplans
from searchkin.plans import neighbours as plans
from searchkin.sources import textfiles as tf
from searchkin.sources.tables import read_table

CASES = [
    (plans.knn_join, plans.KNN_JOIN_SQL),
    (plans.knn_join_where, plans.KNN_JOIN_WHERE_SQL),
    (plans.knn_self_join, plans.KNN_SELF_JOIN_SQL),
    (plans.cluster_neighbours, plans.CLUSTER_NEIGHBOURS_SQL),
    (plans.radius_join_l2, plans.RADIUS_JOIN_L2_SQL),
    (plans.radius_join_l1, plans.RADIUS_JOIN_L1_SQL),
    (plans.radius_self_join_l2, plans.RADIUS_SELF_JOIN_L2_SQL),
    (plans.radius_neighbour_counts, plans.RADIUS_NEIGHBOUR_COUNTS_SQL),
    (plans.box_join, plans.BOX_JOIN_SQL),
    (plans.lookup_points, plans.LOOKUP_POINTS_SQL),
    (plans.approx_radius_join, plans.RADIUS_JOIN_L2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_approx_knn_recall(spark, sf001):
    exact = {(r[0], r[2]) for r in duck(sf001).execute(plans.KNN_JOIN_SQL).fetchall()}
    got = plans.approx_knn_join(spark, sf001).collect()
    probes = {r[0] for r in exact}
    assert {r.probe_id for r in got} == probes
    hit = len({(r.probe_id, r.user_id) for r in got} & exact)
    assert hit / len(exact) >= 0.9


# Small 2-d point set; distances from each point are easy to check by hand.
SMALL = [("a", [0.0, 0.0], 0), ("b", [3.0, 4.0], 0), ("c", [1.0, 0.0], 1),
         ("d", [0.0, 1.0], 1), ("e", [-2.0, 0.0], 0), ("f", [6.0, 8.0], 2)]


def test_small_self_join_and_radius(spark):
    df = spark.createDataFrame(SMALL, "user_id string, vector array<double>, cluster int")
    near = {r.user_id: r.neighbour_id for r in nb.knn_self_join(df, 1, dim=2).collect()}
    assert near == {"a": "c", "b": "d", "c": "a", "d": "a", "e": "a", "f": "b"}
    pairs = {(r.user_a, r.user_b) for r in nb.radius_self_join(df, 1.5, dim=2).collect()}
    assert pairs == {("a", "c"), ("a", "d"), ("c", "d")}


def test_self_join_shared_vectors(spark):
    # Many users on one vector: each sees the others at distance 0, smaller ids first.
    rows = [(f"u{i:02d}", [0.5, 0.5], 0) for i in range(12)] + [("v", [0.6, 0.5], 0)]
    df = spark.createDataFrame(rows, "user_id string, vector array<double>, cluster int")
    out = {}
    for r in nb.knn_self_join(df, 3, dim=2).collect():
        out.setdefault(r.user_id, []).append((r.rank, r.neighbour_id, r.distance))
    assert sorted(out["u00"]) == [(1, "u01", 0.0), (2, "u02", 0.0), (3, "u03", 0.0)]
    assert sorted(out["u01"]) == [(1, "u00", 0.0), (2, "u02", 0.0), (3, "u03", 0.0)]
    assert [n for _, n, _ in sorted(out["v"])] == ["u00", "u01", "u02"]
    counts = {r.user_id: (r.n_within, r.n_same) for r in nb.radius_neighbour_counts(df, 0.2, dim=2).collect()}
    assert counts["u05"] == (12, 11) and counts["v"] == (12, 0)


def _radius_tables(spark, probes, points):
    return (spark.createDataFrame([(i, v) for i, v in enumerate(probes)], "probe_id long, vector array<double>"),
            spark.createDataFrame([(f"u{i}", v) for i, v in enumerate(points)], "user_id string, vector array<double>"))


@pytest.mark.parametrize("shift", [0.0, -3.0, 1e6, 1e15, 1e300])
def test_l1_radius_join_at_the_edges_of_cells(spark, shift):
    # Made-up points on and beside a lattice, so that many lie on an edge or just within the radius.
    pick, step = np.random.default_rng(7), max(0.25, shift * 2.0 ** -50)
    points = (shift + pick.integers(-4, 5, (150, 6)) * step * (pick.random((150, 6)) < 0.4)).tolist()
    points += [points[0], None, [1.0] * 5, [float("nan")] * 6, [None] * 6]
    r = 4 * step
    good = [(i, v) for i, v in enumerate(points) if i < 151]
    want = [(i, f"u{j}", d) for i, a in good for j, b in good if (d := sum(abs(x - y) for x, y in zip(a, b))) < r]
    got = nb.radius_join(*_radius_tables(spark, points, points), r, "l1").collect()
    assert len(want) > 300
    assert_same_rows([tuple(x) for x in got], want)


def test_l1_radius_join_compares_few_far_pairs(spark, monkeypatch):
    # Made-up points, spread evenly over a box four times as wide as the radius.
    pick = np.random.default_rng(8)
    tables = _radius_tables(spark, pick.random((50, 6)).tolist(), pick.random((400, 6)).tolist())
    search, compared = nb.within_pairs, []

    def counted(probes, keys, reach, keep, measure, *rest, **more):
        compared.append(search(probes, keys, reach, F.lit(True), None, *rest, **more).count())
        return search(probes, keys, reach, keep, measure, *rest, **more)

    monkeypatch.setattr(nb, "within_pairs", counted)
    nb.radius_join(*tables, 0.25, "l1")
    assert compared[0] < 50 * 400 / 10


def _brute_knn(probe_rows, point_rows, k, exclude=None):
    ids = [p[0] for p in point_rows]
    mat = np.array([p[1] for p in point_rows])
    out = []
    for pid, vec, owner in probe_rows:
        d = np.sqrt(((mat - np.array(vec)) ** 2).sum(axis=1))
        cand = sorted((float(x), i) for x, i in zip(d, ids) if i != owner)
        out += [(pid, r + 1, i, x) for r, (x, i) in enumerate(cand[:k])]
    return out


def test_profile_neighbours_brute_force(spark, sf001):
    got = [tuple(r) for r in plans.profile_neighbours(spark, sf001).collect()]
    scored = embplans.score_profiles(spark, sf001).collect()
    probes = [(r.line_id, r.vector, r.user_id) for r in scored]
    pts = [(p.user_id, p.vector) for p in read_table(spark, sf001, "user_points").collect()
           if p.vector is not None and len(p.vector) == 6 and all(x is not None and np.isfinite(x) for x in p.vector)]
    assert_same_rows(got, _brute_knn(probes, pts, 5))


def test_similar_users_fixed_embedding_brute_force(spark, sf0001):
    got = [tuple(r) for r in plans.similar_users_fixed_embedding(spark, sf0001).collect()]
    users = duck(sf0001).execute(embplans.EMBED_USERS_SQL).fetchall()
    pts = [(u, v) for u, v, _, _ in users]
    assert_same_rows(got, _brute_knn([(u, v, u) for u, v in pts], pts, 5))


def test_similar_users_rows(spark, sf0001):
    out = plans.similar_users(spark, sf0001).collect()
    assert out and all(1 <= r.rank <= 5 and r.user_id != r.neighbour_id for r in out)
    assert len({r.cluster for r in out}) <= 3


def test_profile_keywords_parse(spark):
    # Made-up profile lines for the test.
    lines = spark.createDataFrame([(1, "01\t  [a] [b]  [a]"), (2, "02\t"), (3, "no tab here")],
                                  "line_id bigint, line string")
    out = {r.line_id: (r.user_id, r.keywords) for r in tf.read_profiles(lines).collect()}
    assert out == {1: ("01", ["[a]", "[b]", "[a]"]), 2: ("02", [])}


def test_degenerate_spreads(spark):
    # All points on one vector, and points spread along a single axis only.
    same = spark.createDataFrame([(f"s{i}", [0.1] * 6, 0) for i in range(4)],
                                 "user_id string, vector array<double>, cluster int")
    probes = spark.createDataFrame([(1, [0.1] * 6), (2, [0.3] * 6)], "probe_id bigint, vector array<double>")
    got = sorted((r.probe_id, r.rank, r.user_id) for r in nb.knn_join(probes, same, 2).collect())
    assert got == [(1, 1, "s0"), (1, 2, "s1"), (2, 1, "s0"), (2, 2, "s1")]
    line = spark.createDataFrame([(f"l{i}", [i / 10.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0) for i in range(10)],
                                 "user_id string, vector array<double>, cluster int")
    near = {r.user_id: r.neighbour_id for r in nb.knn_self_join(line, 1).collect()}
    assert near["l0"] == "l1" and near["l9"] == "l8" and near["l5"] == "l4"
