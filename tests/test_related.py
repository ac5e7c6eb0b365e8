"""Keywords at the smallest angles against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from searchkin.operators.related import related_keywords
from searchkin.sources.tables import read_table


def by_comparing_all(rows, k=5):
    rows = [(w, np.array(v, float)) for w, v in rows if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    words, vectors = [w for w, _ in rows], np.array([v / np.linalg.norm(v) for _, v in rows])
    near = np.clip(vectors @ vectors.T, -1, 1)
    order = np.array([w.encode() for w in words], dtype=object).argsort()
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    out = {}
    for i, w in enumerate(words):
        best = [j for j in np.lexsort((place, -np.round(near[i], 9))) if j != i][:k]
        out[w] = [(words[j], near[i, j]) for j in best]
    return out


def check(found, rows):
    expected = by_comparing_all(rows)
    got = {}
    for r in sorted(found, key=lambda r: (r.word, r.rank)):
        got.setdefault(r.word, []).append((r.related, r.similarity))
        assert r.rank == len(got[r.word])
    assert {w: [x for x, _ in v] for w, v in got.items()} == {w: [x for x, _ in v] for w, v in expected.items() if v}
    for w, v in got.items():
        assert [s for _, s in v] == pytest.approx([s for _, s in expected[w]], abs=1e-12)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_saved_keywords(spark, request, which):
    table = read_table(spark, request.getfixturevalue(which), "keyword_vectors")
    check(related_keywords(table).collect(), [(r.word, r.vector) for r in table.collect()])


def test_near_ties_and_bad_vectors(spark):
    """Many made-up words point almost the same way, so closeness alone picks the wrong ones."""
    pick = np.random.default_rng(3)
    base = np.array([1.0, 2, 3, 4, 5, 6])
    rows = [(f"w{i:02d}", ((base + pick.normal(0, 1e-7, 6)) * pick.uniform(0.1, 9)).tolist()) for i in range(40)]
    rows += [(f"far{i}", pick.normal(0, 1, 6).tolist()) for i in range(20)] + [("zero", [0.0] * 6), ("short", [1.0]), ("none", None)]
    check(related_keywords(spark.createDataFrame(rows, "word string, vector array<double>")).collect(), rows)
    assert related_keywords(spark.createDataFrame(rows[-3:], "word string, vector array<double>")).count() == 0
