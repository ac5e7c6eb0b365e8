"""Fill-in-the-middle texts against cuts found by listing all lines."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from searchkin.llm.fill_in_middle import MOST_ERROR, fill_in_middle, fit_segments, index_lines, line_ends, original_text


def expected(doc_id, text, seed):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts(n):
    pick = random.Random(8)
    signs = ["\n", "\n", "a", "é", "漢字 ", "🙂", "word " * 60, "\r", " ", "x" * 400]
    return ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(n)]


def test_texts_are_cut_where_their_lines_end(documents, odd):
    rows = [(i, t) for i, t in enumerate(made_up_texts(400))] + [(1000, "has <S> in it\n"), (1001, "\n"), (1002, "\n\n"), (1003, "one\n" * 30_000 + "a much longer line " * 900 + "\n" * 500)]
    docs = documents(rows).unionByName(odd)
    found = fill_in_middle(index_lines(docs), seed=7).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr(expected(r.doc_id, r.text, 7)) for r in docs.collect())


def test_texts_come_back_from_their_output(documents):
    docs = documents(list(enumerate(made_up_texts(200))))
    out = fill_in_middle(index_lines(docs), seed=3).withColumn("again", original_text(F.col("output"), F.col("form")))
    assert out.join(docs, "doc_id").filter("again <> text or again is null").count() == 0


def test_shares_are_followed(spark, documents):
    out = fill_in_middle(index_lines(documents([(i, "a\nb\nc") for i in range(2000)])), seed=1, percent=50, suffix_first_percent=20)
    n = {r.form: r["count"] for r in out.groupBy("form").count().collect()}
    assert 900 < n["plain"] < 1100 and 140 < n["spm"] < 260


def test_segments_are_few_and_never_far_off():
    lengths = np.random.default_rng(1).integers(20, 80, 50_000)
    lengths[30_000] = 1_000_000
    offsets, first = line_ends(pa.array(["".join("x" * (n - 1) + "\n" for n in lengths)]))
    assert np.array_equal(offsets, np.append(0, np.cumsum(lengths)))
    knots, residuals = fit_segments(offsets, first)
    assert np.abs(residuals).max() <= MOST_ERROR
    assert len(knots) < 5000


def test_empty_table(documents):
    assert fill_in_middle(index_lines(documents([])), seed=7).count() == 0
