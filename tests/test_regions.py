"""Searches over many small regions against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import assert_same_rows

from searchkin.operators import neighbours as nb


@pytest.fixture
def users(spark):
    # Made-up points on a coarse lattice, so that many distances are equal.
    pick = np.random.default_rng(3)
    rows = [(f"u{i:03d}", [float(x) for x in pick.integers(0, 12, 3)], int(pick.integers(0, 3))) for i in range(400)]
    return rows, spark.createDataFrame(rows, "user_id string, vector array<double>, cluster int")


def _distance(a, b):
    return float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum()))


def test_probes_at_one_spot_are_searched_once(spark, users, monkeypatch):
    rows, df = users
    searched = []
    search = nb.nearest_keys
    monkeypatch.setattr(nb, "nearest_keys", lambda probes, *rest: searched.append(probes.count()) or search(probes, *rest))
    probes = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(50)], "probe_id long, vector array<double>")
    near = sorted((_distance([1.0, 2.0, 3.0], v), u) for u, v, _ in rows)[:2]
    want = [(i, rank + 1, u, d) for i in range(50) for rank, (d, u) in enumerate(near)]
    assert_same_rows([tuple(r) for r in nb.knn_join(probes, df, 2, dim=3).collect()], want)
    assert searched == [1]
