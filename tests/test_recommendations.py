"""Suggested queries against counting every neighbour's whole list."""

from __future__ import annotations

import random

import pytest
from helpers import assert_matches_sql
from searchkin.plans import neighbours as plans


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_recommend_queries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(plans.recommend_queries(spark, data_dir), plans.RECOMMEND_QUERIES_SQL, data_dir)
