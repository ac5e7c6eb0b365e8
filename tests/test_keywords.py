"""Keyword profile jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, assert_same_rows, duck

from searchkin.functions.search_key import search_key
from searchkin.operators import keywords as kw
from searchkin.plans import keywords as plans
from searchkin.sources import log as logsrc

CASES = [
    (plans.read_query_log, plans.READ_QUERY_LOG_SQL),
    (plans.bad_log_lines, plans.BAD_LOG_LINES_SQL),
    (plans.distinct_user_keywords, plans.DISTINCT_USER_KEYWORDS_SQL),
    (plans.keyword_profiles, plans.KEYWORD_PROFILES_SQL),
    (plans.keyword_profiles_capped, plans.KEYWORD_PROFILES_CAPPED_SQL),
    (plans.keyword_vocabulary, plans.KEYWORD_VOCABULARY_SQL),
    (plans.unknown_keywords, plans.UNKNOWN_KEYWORDS_SQL),
    (plans.identical_profile_groups, plans.IDENTICAL_PROFILE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _log(spark, lines):
    rows = [(i, "f1", line, None, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "record_id bigint, source_file string, line string, "
                                       "logged_at timestamp, ingested_at timestamp")


# Made-up log lines for the test, including malformed ones.
LINES = [
    "007\t[train+times]",
    "007\t[天气预报]",
    "7\t[maps]\textra\tfields",
    "007\t[train+times]",
    ".25\t[maps]",
    ".25\t[Maps]",
    "%u0041\t[\"quoted]",
    "",
    "   ",
    "u1",
    "u1\t",
    "u1\t\tx",
    "\tq",
    " \t ",
]


def test_profiles_small(spark):
    out = kw.keyword_profiles(_log(spark, LINES))
    assert_same_rows([tuple(r) for r in out.collect()], [
        ("007", ["[train+times]", "[天气预报]"], 2),
        ("7", ["[maps]"], 1),
        (".25", ["[maps]", "[Maps]"], 2),
        ("%u0041", ["[\"quoted]"], 1),
        (" ", [" "], 1),
    ])


def test_bad_lines_small(spark):
    out = logsrc.bad_log_lines(_log(spark, LINES)).select("line", "reason")
    assert_same_rows([tuple(r) for r in out.collect()], [
        ("", "no_tab"), ("   ", "no_tab"), ("u1", "no_tab"),
        ("u1\t", "empty_query"), ("u1\t\tx", "empty_query"), ("\tq", "empty_user"),
    ])


def test_error_mode_fails(spark):
    with pytest.raises(Exception, match="bad log line"):
        logsrc.read_query_log(_log(spark, LINES), on_bad="error").collect()


def test_capped_truncates(spark):
    lines = [f"u\t[q{i}]" for i in range(7)] + ["v\t[a]"]
    out = {r.user_id: r for r in kw.keyword_profiles_capped(_log(spark, lines), cap=3).collect()}
    assert out["u"].keywords == ["[q0]", "[q1]", "[q2]"]
    assert out["u"].n_distinct == 7 and out["u"].truncated
    assert out["v"].keywords == ["[a]"] and not out["v"].truncated


def test_identical_groups_ignore_order(spark):
    lines = ["a\t[x]", "a\t[y]", "b\t[y]", "b\t[x]", "b\t[x]", "c\t[x]"]
    out = kw.identical_profile_groups(_log(spark, lines)).collect()
    assert [tuple(r) for r in out] == [(["[x]", "[y]"], 2, "a", "b")]


def test_queries_typed_differently_meet_their_word(spark):
    lines = ["a\tFOO bar", "b\tFOO bar", "b\tｆｏｏ　ｂａｒ", "c\tcafé", "c\tSTRASSE", "c\tfoo-bar", "d\tfoobar", "e\t①"]
    words = spark.createDataFrame([(w, [0.0] * 6) for w in ["foobar", "foo bar", "café", "Straße", "1", "other"]], "word string, vector array<double>")
    found = kw.match_unknown_queries(_log(spark, lines), words).collect()
    assert sorted(tuple(r) for r in found) == sorted([
        ("FOO bar", "foo bar", 2), ("ｆｏｏ　ｂａｒ", "foo bar", 1), ("café", "café", 1), ("STRASSE", "Straße", 1), ("①", "1", 1)])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_match_unknown_queries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    words = [r[0] for r in con.execute("SELECT word FROM keyword_vectors ORDER BY word").fetchall()]
    known = {}
    for w in words:
        known.setdefault(search_key(w), w)
    exact = set(words)
    reach = con.execute(f"WITH {plans._GOOD_LINES_SQL} SELECT query, count(*) FROM pairs GROUP BY query").fetchall()
    expected = [(q, known[search_key(q)], n) for q, n in reach if q not in exact and search_key(q) in known]
    assert expected
    assert_same_rows([tuple(r) for r in plans.match_unknown_queries(spark, data_dir).collect()], expected)
