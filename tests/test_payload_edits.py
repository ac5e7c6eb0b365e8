"""Edits by a caller's function against a dictionary edited one change at a time."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same_rows

from searchkin.operators.payload_edits import edit_by_function
from searchkin.plans.edits import count_edits, edit_points_by_function
from searchkin.sources.tables import read_table

CHANGES = "change_id long, batch_id long, op string, vector array<double>, user_id string, cluster int"


def _valid(v):
    return v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_whole_feed_equals_editing_a_dictionary(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = {}
    for p in sorted(read_table(spark, data_dir, "user_points").collect(), key=lambda p: p.user_id or ""):
        if _valid(p.vector):
            table[tuple(x + 0.0 for x in p.vector)] = {"user_id": p.user_id, "cluster": p.cluster, "n_edits": 0}
    changes = {c.change_id: c for c in read_table(spark, data_dir, "point_changes").collect()}
    for _, c in sorted(changes.items()):
        if _valid(c.vector):
            key = tuple(x + 0.0 for x in c.vector)
            new = count_edits(table.get(key), c.asDict())
            table.pop(key, None)
            if new:
                table[key] = new
    found = edit_points_by_function(spark, data_dir)
    assert found.columns == ["vector", "user_id", "cluster", "n_edits"]
    assert_same_rows([tuple(r) for r in found.collect()], [(k, *p.values()) for k, p in table.items()])


def test_one_key_with_most_changes_keeps_their_order(spark):
    """The order of made-up changes shows in the result, across many batches of rows."""

    def join_names(payload, change):
        return None if change["op"] == "delete" else {"names": (payload["names"] if payload else "") + change["user_id"]}

    v, other = [0.0] * 6, [1.0] * 6
    rows = [(i, 0, "delete" if i == 300 else "upsert", [-0.0] * 6 if i % 2 else v, chr(97 + i % 26), 0) for i in range(3000)]
    rows += [(5000, 0, "delete", other, None, None), (5001, 0, "insert", other, "new", 1), (5002, 0, "insert", [1.0], "bad", 1), (5001, 0, "insert", other, "new", 1)]
    points = spark.createDataFrame([(v, "start:"), (other, "gone"), ([2.0] * 6, "kept")], "vector array<double>, names string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        result, rejected = edit_by_function(points, spark.createDataFrame(rows, CHANGES).repartition(9), join_names)
        found = {r.vector[0]: r.names for r in result.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {0.0: "".join(chr(97 + i % 26) for i in range(301, 3000)), 1.0: "new", 2.0: "kept"}
    assert [(r.change_id, r.reason) for r in rejected.collect()] == [(5002, "invalid_vector")]
