"""Keyword vectors learned from made-up lists with known topics."""

from __future__ import annotations

import random

import numpy as np

from searchkin.operators import training
from searchkin.operators.training import context_counts, cut_long_lists, fit_keyword_vectors

TOKENS = "owner string, position long, word string"


def topic_lists(topics=5, words=20, users=400, seed=1):
    """Each user searches within one topic, and one crawler searches everything in random order."""
    pick = random.Random(seed)
    rows = []
    for u in range(users):
        topic = u % topics
        chosen = pick.sample(range(words), 5)
        rows += [(f"u{u}", 1000 * i + u, f"t{topic}_{w}") for i, w in enumerate(chosen)]
    everything = [f"t{t}_{w}" for t in range(topics) for w in range(words)]
    pick.shuffle(everything)
    return rows + [("crawler", i, w) for i, w in enumerate(everything)] + [("loner", 1, "only once")]


def test_related_keywords_end_up_close(spark):
    rows = fit_keyword_vectors(spark.createDataFrame(topic_lists(), TOKENS), seed=3).collect()
    found = {r.word: np.array(r.vector) for r in rows}
    assert len(found) == len(rows) == 101
    assert all(len(v) == 6 and abs(np.linalg.norm(v) - 1) < 1e-6 for v in found.values())
    words = sorted(w for w in found if w != "only once")
    near = np.array([found[w] for w in words]) @ np.array([found[w] for w in words]).T
    np.fill_diagonal(near, -2)
    nearest = near.argsort(axis=1)[:, -5:]
    same = [words[i][:2] == words[j][:2] for i in range(len(words)) for j in nearest[i]]
    assert np.mean(same) > 0.95


def test_refit_agrees_however_rows_are_spread(spark):
    tokens = spark.createDataFrame(topic_lists(users=100), TOKENS)
    one = {r.word: r.vector for r in fit_keyword_vectors(tokens, seed=3).collect()}
    again = {r.word: r.vector for r in fit_keyword_vectors(tokens.orderBy("word").repartition(7), seed=3).collect()}
    assert one == again
    assert one != {r.word: r.vector for r in fit_keyword_vectors(tokens, seed=4).collect()}


def test_contexts_equal_a_plain_count(spark):
    rows = [("a", i, w) for i, w in enumerate("x y x z y w v u".split())] + [("b", 5, "x"), ("b", 9, "u")]
    expected = {}
    for owner in "ab":
        words = [w for o, _, w in rows if o == owner]
        for i, x in enumerate(words):
            for j, y in enumerate(words):
                if x != y and 0 < abs(i - j) <= 2:
                    expected[x, y] = expected.get((x, y), 0) + 1
    found = {(r.word, r.context): r.n for r in context_counts(spark.createDataFrame(rows, TOKENS), window=2).collect()}
    assert found == expected


def test_long_lists_are_cut(spark):
    rows = [("long", 3 * i, f"w{i}") for i in range(1000)] + [("short", i, "w") for i in range(99)]
    parts = cut_long_lists(spark.createDataFrame(rows, TOKENS), 100).groupBy("owner", "part").count().collect()
    assert sorted(r["count"] for r in parts) == [99] + [100] * 10


def test_words_without_contexts_and_empty_input(spark):
    lone = fit_keyword_vectors(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], TOKENS), seed=1).collect()
    assert {r.word for r in lone} == {"x", "y"} and lone[0].vector != lone[1].vector
    assert fit_keyword_vectors(spark.createDataFrame([], TOKENS), seed=1).count() == 0


def test_a_step_sends_each_shelf_its_own_words_once(spark, monkeypatch):
    # 3 lists of 600 words: counts of pairs would be about ten rows for each word of a list.
    tokens = spark.createDataFrame([(f"u{u}", i, f"w{i * (u + 1) % 601}") for u in range(3) for i in range(600)], TOKENS)
    whole = {r.word: r.vector for r in fit_keyword_vectors(tokens, seed=3).collect()}
    written, cut = [], training.cut_lineage
    monkeypatch.setattr(training, "SHELF", 1)
    monkeypatch.setattr(training, "cut_lineage", lambda df: written.append(cut(df)) or written[-1])
    shelved = training.shelved_lists(tokens, shelf=600)
    assert shelved.select("shelf").distinct().count() <= 3
    dealt = {r.word: r.vector for r in fit_keyword_vectors(tokens, seed=3).collect()}
    assert dealt.keys() == whole.keys()
    assert max(np.abs(np.subtract(dealt[w], whole[w])).max() for w in whole) < 1e-5
    assert max(df.count() for df in written) <= 601
