"""Bulk edits against a dictionary edited one change at a time."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same_rows
from searchkin.plans import edits as plans
from searchkin.sources.tables import read_table


def _valid(v):
    return v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)


def _key(v):
    return tuple(x + 0.0 for x in v)


def _model(spark, data_dir):
    points = read_table(spark, data_dir, "user_points").collect()
    base = {}
    for p in points:
        if _valid(p.vector):
            k = _key(p.vector)
            if k not in base or p.user_id > base[k][1]:
                base[k] = (list(p.vector), p.user_id, p.cluster)
    seen, changes = set(), []
    for c in sorted(read_table(spark, data_dir, "point_changes").collect(), key=lambda c: c.change_id):
        if c.change_id not in seen:
            seen.add(c.change_id)
            changes.append(c)
    return base, changes


def _apply(base, changes):
    table = dict(base)
    rejected = []
    for c in changes:
        if not _valid(c.vector):
            rejected.append((c.change_id, c.batch_id, c.op, "invalid_vector"))
            continue
        k = _key(c.vector)
        if c.op == "insert":
            if c.user_id is None:
                rejected.append((c.change_id, c.batch_id, c.op, "null_payload"))
            elif k in table:
                rejected.append((c.change_id, c.batch_id, c.op, "duplicate_key"))
            else:
                table[k] = (list(c.vector), c.user_id, c.cluster)
        elif c.op == "upsert":
            if c.user_id is None:
                table.pop(k, None)
            else:
                table[k] = (list(c.vector), c.user_id, c.cluster)
        elif c.op == "delete":
            if k in table:
                del table[k]
            else:
                rejected.append((c.change_id, c.batch_id, c.op, "missing_key"))
    return table, rejected


def _rows(table):
    return [(_key(v), u, c) for v, u, c in table.values()]


def _got(df):
    return [(_key(r.vector), r.user_id, r.cluster) for r in df.collect()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_merge_and_rejects(spark, request, which):
    data_dir = request.getfixturevalue(which)
    base, changes = _model(spark, data_dir)
    table, rejected = _apply(base, changes)
    assert_same_rows(_got(plans.merge_points(spark, data_dir)), _rows(table))
    assert_same_rows([tuple(r) for r in plans.point_change_rejects(spark, data_dir).collect()], rejected)
    counts = plans.count_points_after_changes(spark, data_dir).collect()
    assert [tuple(r) for r in counts] == [(len(base), len(table), len(rejected))]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_insert_if_absent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    base, changes = _model(spark, data_dir)
    table = dict(base)
    for c in changes:
        if c.op == "insert" and c.user_id is not None and _valid(c.vector) and _key(c.vector) not in table:
            table[_key(c.vector)] = (list(c.vector), c.user_id, c.cluster)
    assert_same_rows(_got(plans.insert_points_if_absent(spark, data_dir)), _rows(table))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upsert(spark, request, which):
    data_dir = request.getfixturevalue(which)
    base, changes = _model(spark, data_dir)
    table = dict(base)
    for c in changes:
        if c.op == "upsert" and c.user_id is not None and _valid(c.vector):
            table[_key(c.vector)] = (list(c.vector), c.user_id, c.cluster)
    assert_same_rows(_got(plans.upsert_points(spark, data_dir)), _rows(table))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_insert_batches(spark, request, which):
    data_dir = request.getfixturevalue(which)
    base, changes = _model(spark, data_dir)
    table = dict(base)
    batches = {}
    for c in changes:
        if c.op == "insert" and _valid(c.vector):
            batches.setdefault(c.batch_id, []).append(c)
    for b in sorted(batches):
        cs = batches[b]
        keys = [_key(c.vector) for c in cs]
        if any(c.user_id is None for c in cs) or len(set(keys)) != len(keys) or any(k in table for k in keys):
            continue
        for c in cs:
            table[_key(c.vector)] = (list(c.vector), c.user_id, c.cluster)
    assert_same_rows(_got(plans.insert_points(spark, data_dir)), _rows(table))
