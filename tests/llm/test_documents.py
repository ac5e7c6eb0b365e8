"""Operators on documents against brute force, hand-worked cases and held-out rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchkin.llm import jaccard_join
from searchkin.llm.decision_lists import judge_documents, text_statistics
from searchkin.llm.decontamination import overlaps, without_overlaps
from searchkin.llm.jaccard_join import similar_groups
from searchkin.llm.license_scan import detect, scan_licenses, signature_rules
from searchkin.llm.line_dedup import drop_boilerplate
from searchkin.llm.lm_scoring import entropy_differences
from searchkin.llm.quality_classifier import ACCEPTED, accepted_documents, fit, score_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(pick, n):
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(4)) for _ in range(n))


def grouped_by_hand(rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_similar_groups_equal_brute_force(documents):
    pick, texts = random.Random(1), []
    shared = sentence(pick, 60)
    for _ in range(12):
        words = sentence(pick, pick.choice([3, 5, 40, 120])).split()
        for _ in range(pick.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(shared + " " + sentence(pick, 60))
    rows = list(enumerate([*texts, None, "", " \n ", texts[0].upper(), texts[0]]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(rows)).collect()}
    assert found == grouped_by_hand(rows)


def test_similar_groups_take_odd_and_empty_tables(documents, odd):
    assert similar_groups(odd).count() == odd.count()
    assert similar_groups(documents([])).count() == 0


def test_overlaps_tolerate_two_exchanged_words(spark, documents):
    pick = random.Random(2)
    item = sentence(pick, 30).split()
    around = sentence(pick, 50)
    two, many = list(item), list(item)
    two[4], two[9] = "other", "words"
    many[::4] = ["gone"] * len(many[::4])
    docs = documents([(1, f"{around} {' '.join(item)}, {around}"), (2, " ".join(two[:13]).upper()), (3, " ".join(many)), (4, around), (5, None), (6, " ".join(item[:12]))])
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_equal) for r in overlaps(docs, benchmark).collect()} == {(1, 9, 30), (2, 9, 11)}
    assert {r.doc_id for r in without_overlaps(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_overlaps_find_short_passages(spark, documents):
    pick = random.Random(3)
    around = sentence(pick, 20)
    items = {n: sentence(pick, n).split() for n in (1, 3, 7, 8, 10, 12)}
    rows, expected = [], set()
    for n, item in items.items():
        for k in range(-1, n):
            words = [w if i != k else "other" for i, w in enumerate(item)]
            rows.append((100 * n + k + 1, f'{around} "{" ".join(words)}" {around}'))
            if k < 0 or n >= 8:
                expected.add((100 * n + k + 1, n, n - (k >= 0), n))
        twice = ["other", *item[1:-1], "other"]
        rows.append((100 * n + 50, " ".join(twice)))
    benchmark = spark.createDataFrame([(n, f'"{" ".join(item)}."') for n, item in items.items()] + [(0, " ... ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_equal, r.item_words) for r in overlaps(documents(rows), benchmark).collect()} == expected


def test_boilerplate_lines_go_and_lines_of_copies_stay(documents):
    pages = [(i, f"Home | News\n{'text of page ' * 5}{i}\n\nimprint", "site") for i in range(20)]
    copies = [(100 + i, "one long line that all copies of a page have in common\nHome | News", "site") for i in range(20)]
    other = [(200, "Home | News\nalone", "small"), (201, None, "small"), (202, "", None)]
    short = [(300, "Home | News\nshort\nHome | News\nimprint", "site"), (301, "imprint", "site")]
    found = {r.doc_id: r for r in drop_boilerplate(documents(pages + copies + other + short)).collect()}
    assert found[3].text == f"{'text of page ' * 5}3\n" and found[3]._dropped == 2
    assert all(found[i].text == "one long line that all copies of a page have in common" for i in range(100, 120))
    assert (found[300].text, found[300]._dropped) == ("short", 3) and (found[301].text, found[301]._dropped) == ("", 1)
    assert found[200].text == "Home | News\nalone" and found[201].text is None and found[202].text == ""


def labelled(spark, documents, n=160):
    pick = random.Random(6)
    rows = [(i, sentence(pick, 60) if i % 2 else " ".join(w + pick.choice(["$$$", "###"]) for w in sentence(pick, 60).split())) for i in range(n)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(n)] + [(9999, 1, None), (1, None, None)], "doc_id long, quality int, toxic int")
    return documents(rows), labels


def test_classifier_tells_held_out_texts_apart(spark, documents, odd):
    docs, labels = labelled(spark, documents)
    model = fit(docs, labels.filter("doc_id % 4 < 2"))
    held = score_documents(docs.filter("doc_id % 4 >= 2"), model).collect()
    assert sum((r._score >= ACCEPTED) == bool(r.doc_id % 2) for r in held) >= 0.95 * len(held)
    assert all(0 <= r._score <= 1 for r in score_documents(odd, model).collect())


def test_classifier_without_labels_keeps_columns(spark, documents, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert accepted_documents(odd, none).columns == odd.columns
    assert accepted_documents(documents([]), none).count() == 0


def test_rules_recognise_marked_texts(spark, documents, odd):
    docs, labels = labelled(spark, documents, 400)
    found = judge_documents(docs, labels).collect()
    assert sum(r.kept == bool(r.doc_id % 2) for r in found) >= 0.95 * len(found)
    assert judge_documents(odd, labels).count() == odd.count()


def test_statistics_equal_brute_force(documents):
    pick = random.Random(8)
    texts = ["".join(pick.choice(["a ", "b ", "c\n", "a b c d e f g h ", "#", "\t", "é"]) for _ in range(pick.randrange(60))) for _ in range(60)] + [None]
    found = {r.doc_id: r for r in text_statistics(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("text, labels, base, places", [
    ("Licensed under the Apache License, Version 2.0.", "apache", "", (None, None)),
    ("See: GNU General Public License, version 3. All rights reserved.", "gpl,reserved", "gpl,reserved", (2, 7)),
    ("Released under CC-BY-NC 4.0", "cc-by,cc-by-nc", "cc-by", (2, 2)),
    ("accby generally", "", "", (None, None)),
    ("This text is in the public-domain.", "public-domain", "", (None, None)),
    ("Dedicated to the public\ndomain by its author.", "public-domain", "", (None, None)),
    (None, "", "", (None, None)),
])
def test_license_notices(documents, text, labels, base, places):
    r = scan_licenses(documents([(1, text)])).first()
    assert (r.labels, r.base_labels, (r.first_word, r.last_word)) == (labels, base, places)
    assert 0 <= r.score <= 1 and len(signature_rules()) > 200


def test_scoring_prefers_texts_like_the_target(documents, odd):
    pick = random.Random(9)
    usual, wanted = sentence(pick, 30).split(), sentence(pick, 30).split()
    rows = [(i, " ".join(pick.choices(wanted if i % 4 == 0 else usual, k=50))) for i in range(120)]
    found = entropy_differences(documents(rows), documents(rows).filter("doc_id % 8 = 0")).collect()
    assert max(r.score for r in found if r.doc_id % 4 == 0) < min(r.score for r in found if r.doc_id % 4)
    assert entropy_differences(odd, documents([(None, "")])).filter("score <> 0").isEmpty()
    assert entropy_differences(documents([]), documents([])).count() == 0


def losses_by_hand(texts, chosen):
    """Mean loss of each text under the model counted on the ``chosen`` ones without the text itself."""
    words = [WORD.findall((t or "").lower()) for t in texts]
    vocabulary, out = len({w for x in words for w in x}), []
    counts = lambda x: (collections.Counter(x and [None, *x]), collections.Counter(zip([None, *x], x)))
    everything = [counts([]), *(counts(words[i]) for i in chosen)]
    single, pairs = sum((x[0] for x in everything), collections.Counter()), sum((x[1] for x in everything), collections.Counter())
    for i, x in enumerate(words):
        own = counts(x if i in chosen else [])
        one, two = (lambda k: single[k] - own[0][k]), (lambda k: pairs[k] - own[1][k])
        total = single.total() - single[None] - len(x) * (i in chosen)
        loss = lambda a, b: -math.log((two((a, b)) + 4 * (one(b) + 0.5) / (total + 0.5 * vocabulary)) / (one(a) + 4))
        out.append(sum(map(loss, [None, *x], x)) / max(1, len(x)))
    return out


def test_scoring_counts_every_word_and_pair(documents):
    pick = random.Random(10)
    texts = [" ".join(str(pick.randrange(pick.choice([30, 10**6]))) for _ in range(1500)) for _ in range(120)] + [None, " ", "Once ONCE once"]
    assert len({w for t in texts[:120] for w in t.split()}) > 1 << 16
    docs = documents(list(enumerate(texts)))
    found = entropy_differences(docs.repartition(5), docs.filter("doc_id % 8 = 0")).collect()
    usual, target = losses_by_hand(texts, range(len(texts))), losses_by_hand(texts, range(0, len(texts), 8))
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        assert (r.background_loss, r.target_loss, r.score) == pytest.approx((usual[r.doc_id], target[r.doc_id], target[r.doc_id] - usual[r.doc_id]))


def test_being_counted_makes_no_text_likelier(documents):
    """Equally good texts, of which half are in the target; bad ones use other words."""
    pick = random.Random(11)
    good, bad = ([f"{kind}{i}" for i in range(300)] for kind in "gb")
    docs = documents([(i, " ".join(pick.choice(bad if i % 3 == 0 else good) for _ in range(150))) for i in range(600)])
    scores = {r.doc_id: r.score for r in entropy_differences(docs, docs.filter("doc_id % 3 = 1")).collect()}
    inside, outside, other = (np.mean([x for i, x in scores.items() if i % 3 == k]) for k in (1, 2, 0))
    assert abs(inside - outside) < 0.05 < other - outside


def test_columns_with_clashing_names_stay(spark, documents):
    names = ["_site", "_known", "_kept", "_lines", "_dropped", "_Score", "with.dot"]
    docs = documents([(k, f"site menu\npage {k}", "s") for k in range(20)]).select("*", *[F.lit(n).alias(n) for n in names])
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = corpus_pipeline.drop_boilerplate_lines(spark, docs, "")
    assert out.columns == docs.columns and accepted_documents(docs, none).columns == docs.columns
    accepted_documents(docs, none).collect()
    rows = out.collect()
    assert sorted(r.text for r in rows) == sorted(f"page {k}" for k in range(20))
    assert all(r[n] == n for r in rows for n in names)
    assert all(r._dropped == 1 for r in drop_boilerplate(docs).collect())


def test_boilerplate_of_empty_table_and_repeated_rows(documents, odd):
    assert drop_boilerplate(documents([])).count() == 0
    assert drop_boilerplate(odd).count() == odd.count()


def test_notices_inside_others_equal_brute_force():
    """Made-up runs of notices that contain one another."""
    parts = ["licensed under the ", "mit license", "apache license version 2.0", "gnu general public license", " all rights reserved", " cc by ", ", ", " the "]
    pick = random.Random(3)
    for _ in range(50):
        text = "".join(pick.choices(parts, k=40))
        found = [(m.start(), m.end(), r) for r in signature_rules() if r.keyword in text for m in r.pattern.finditer(text)]
        kept = []
        for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0])):
            if rule.base or not any(a <= start and end <= b for a, b, other in kept if not other.base):
                kept.append((start, end, rule))
        assert detect(text) == kept


def test_similar_groups_shuffle_no_texts(spark, monkeypatch):
    # Made-up texts: two near copies and one of its own.
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1] + ["x"])), (3, "a b c d e f")], "doc_id long, text string")
    plans, cut = [], jaccard_join.cut_lineage
    monkeypatch.setattr(jaccard_join, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
        assert found == {1: 1, 2: 1, 3: 3}
        assert not any("SortMergeJoin [doc_id" in plan for plan in plans)
        monkeypatch.setattr(jaccard_join, "SENT_IDS", 0)
        assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == found
        assert any("SortMergeJoin [doc_id" in plan for plan in plans)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_unrelated_texts_that_share_ngrams_are_not_compared_in_full(documents):
    pick = random.Random(5)
    text, other, shared = sentence(pick, 300).split(), sentence(pick, 280), sentence(pick, 20)
    edited = text[:100] + ["changed"] + text[101:200] + ["changed"] + text[201:]
    docs = documents([(1, " ".join(text) + " " + shared), (2, " ".join(edited) + " " + shared), (3, other + " " + shared)])
    described = jaccard_join.describe_sets(docs)
    key = {r.doc_id: r.key for r in described.filter("found is null").collect()}
    pairs = docs.sparkSession.createDataFrame([(key[1], key[2]), (key[1], key[3]), (key[2], key[3])], "a long, b long")
    left = jaccard_join.alike_in_outline(docs, described, pairs).collect()
    assert [(r.a, r.b) for r in left] == [(key[1], key[2])]


def test_full_sets_are_compared_without_batches_of_pairs(documents):
    pick = random.Random(5)
    base = sentence(pick, 60).split()
    docs = documents([(1, " ".join(base)), (2, " ".join([*base[:-1], "changed"])), (3, " ".join([*base[:30], *sentence(pick, 30).split()]))])
    described = jaccard_join.describe_sets(docs)
    key = {r.doc_id: r.key for r in described.filter("found is null").collect()}
    pairs = docs.sparkSession.createDataFrame([(key[1], key[2]), (key[1], key[3])], "a long, b long")
    near = jaccard_join.verified(docs, described, pairs)
    assert [(r.a, r.b) for r in near.collect()] == [(key[1], key[2])]
    # A batch of pairs sent to Python would hold thousands of full sets at once.
    assert "InArrow" not in near._jdf.queryExecution().executedPlan().toString()


def test_frequent_ngrams_are_counted_like_all():
    grams = np.random.default_rng(3).integers(0, 400, 1000, dtype=np.uint64)
    values, counts = np.unique(grams, return_counts=True)
    often, found = jaccard_join.found_often(grams.copy())
    assert often.tolist() == values[counts >= 3].tolist() and found.tolist() == counts[counts >= 3].tolist()
    assert all(len(x) == 0 for n in range(3) for x in jaccard_join.found_often(np.arange(n, dtype=np.uint64)))
