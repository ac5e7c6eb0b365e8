"""Cluster and daily reports against DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_matches_sql

from searchkin.operators import sittings
from searchkin.plans import embedding, reports


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(reports.cluster_top_keywords, reports.CLUSTER_TOP_KEYWORDS_SQL),
                                     (reports.daily_query_reach, reports.DAILY_QUERY_REACH_SQL),
                                     (reports.next_queries, reports.NEXT_QUERIES_SQL),
                                     (reports.reconcile_user_stages, reports.RECONCILE_USER_STAGES_SQL),
                                     (embedding.extend_keyword_vectors, embedding.EXTEND_KEYWORD_VECTORS_SQL)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_activity_counts_copies_once(spark):
    """Made-up log rows: a copy, a late row, a row without event time and a bad line."""
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [(1, "f", "u\tfoo", at(1), at(1)), (1, "f", "u\tfoo", at(1), at(1)), (2, "f", "u\tfoo\tx", at(2), at(5)),
            (3, "f", "u\tbar", None, at(6)), (4, "f", "u\t", at(7), at(7)), (5, "f", "v\tfoo", None, at(8))]
    log = spark.createDataFrame(rows, "record_id long, source_file string, line string, logged_at timestamp, ingested_at timestamp")
    found = {r.user_id: tuple(r)[1:3] + (r.late_share,) for r in reports.activity_per_user(log).collect()}
    assert found == {"u": (3, 2, 0.5), "v": (1, 1, None)}


def test_shared_queries_of_neighbours(spark):
    near = spark.createDataFrame([("a", 1, "b"), ("b", 1, "a"), ("c", 1, "a")], "user_id string, rank int, neighbour_id string")
    pairs = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("b", "w")], "user_id string, query string")
    found = {tuple(r) for r in reports.shared_queries(near, pairs).collect()}
    assert found == {("a", 1, "b", 1, 2, 3), ("b", 1, "a", 1, 3, 2), ("c", 1, "a", 0, 0, 2)}


def test_next_searches_across_slots(spark):
    """Made-up searches: a step over the end of a half hour, one of exactly 30 minutes, one too late, a repeated query."""
    at = lambda minute: dt.datetime(2026, 3, 1, 8, 0) + dt.timedelta(minutes=minute)
    rows = [(1, "u\ta", at(25)), (2, "u\tb", at(35)), (2, "u\tb", at(35)), (3, "u\tc", at(65)), (4, "u\td", at(96)), (5, "u\td", at(97)),
            (6, "u\te", at(97)), (7, "v\ta", at(26)), (8, "u\tf", None)]
    log = spark.createDataFrame(rows, "record_id long, line string, logged_at timestamp")
    assert sorted(tuple(r) for r in sittings.next_searches(log).collect()) == [("u", "a", "b"), ("u", "b", "c"), ("u", "d", "e")]
