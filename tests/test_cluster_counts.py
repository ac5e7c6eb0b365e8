"""Models for several numbers of clusters: laws on the tables, known groups in made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from searchkin.operators import cluster_counts
from searchkin.plans.points import compare_cluster_counts
from searchkin.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_costs_agree_with_their_centroids(spark, request, which):
    data_dir = request.getfixturevalue(which)
    points = [r.vector for r in read_table(spark, data_dir, "user_points").collect()]
    points = np.array([v for v in points if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)])
    rows = compare_cluster_counts(spark, data_dir).collect()
    assert [r.k for r in rows] == list(range(2, 9))
    total = ((points - points.mean(axis=0)) ** 2).sum()
    for r in rows:
        centers = np.array(r.centroids)
        assert 1 <= len(centers) <= r.k and centers.shape[1] == 6
        wss = ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum()
        assert r.wss == pytest.approx(wss, rel=1e-9) and r.wss <= total


def test_known_groups_are_found_in_shared_passes(spark, monkeypatch):
    middle = np.random.default_rng(1).integers(0, 2, (4, 6)) * 10.0 + np.arange(4)[:, None] * 3
    rows = [((middle[i % 4] + np.random.default_rng(i).normal(0, 0.1, 6)).tolist(),) for i in range(400)]
    passes = []
    one_pass = cluster_counts.assign_and_sum
    monkeypatch.setattr(cluster_counts, "assign_and_sum", lambda *x: passes.append(1) or one_pass(*x))
    found = {r.k: r for r in cluster_counts.compare_cluster_counts(spark.createDataFrame(rows, "vector array<double>"), [2, 3, 4, 5]).collect()}
    assert found[4].wss < 50 < found[3].wss < found[2].wss
    assert len(passes) <= 21


def test_few_points(spark):
    one = spark.createDataFrame([([1.0] * 6,), ([1.0] * 6,), (None,)], "vector array<double>")
    assert [tuple(r) for r in cluster_counts.compare_cluster_counts(one, [2]).collect()] == [(2, [[1.0] * 6], 0.0)]
    assert cluster_counts.compare_cluster_counts(one.filter("vector is null"), [2]).count() == 0
