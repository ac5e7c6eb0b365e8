"""Profile and assignment text formats, and the keyword aggregation job."""

from __future__ import annotations

import glob
import os
import re

import numpy as np
import pytest
from helpers import assert_matches_sql, assert_same_rows, duck

from searchkin.plans import aggregation as agg
from searchkin.plans import keywords as kwplans
from searchkin.plans import textio
from searchkin.session import new_work_dir
from searchkin.sources import textfiles as tf
from searchkin.sources.tables import read_table, table_path

# Profiles of the log with queries holding a space left out, in DuckDB SQL.
_PROFILES_NO_SPACE_SQL = kwplans.KEYWORD_PROFILES_SQL.replace(
    "FROM pairs GROUP BY user_id", "FROM pairs WHERE position(' ' IN query) = 0 GROUP BY user_id")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_read_profiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(textio.read_profiles(spark, data_dir), textio.READ_PROFILES_SQL, data_dir)


def test_write_profiles_round_trip_and_sorted_files(spark, sf001):
    out = new_work_dir(spark, "test_write_profiles")
    got = textio.write_profiles(spark, sf001, out)
    expected = duck(sf001).execute(_PROFILES_NO_SPACE_SQL).fetchall()
    want = [(u, u + "\t" + " ".join(k)) for u, k, _ in expected]
    assert_same_rows([tuple(r) for r in got.collect()], want)
    for f in glob.glob(os.path.join(_local(out), "profiles", "part-*")):
        ids = [line.split("\t", 1)[0] for line in open(f, encoding="utf-8").read().split("\n") if line]
        assert [i.encode() for i in ids] == sorted(i.encode() for i in ids)
    n_space = duck(sf001).execute(
        "WITH " + kwplans._GOOD_LINES_SQL + " SELECT count(*) FROM pairs WHERE position(' ' IN query) > 0"
    ).fetchone()[0]
    assert spark.read.parquet(f"{out}/rejected_queries").count() == n_space
    with pytest.raises(Exception):
        textio.write_profiles(spark, sf001, out)


def test_write_assignments_round_trip(spark, sf001):
    out = new_work_dir(spark, "test_write_assignments")
    got = {r.user_id: r.line for r in textio.write_assignments(spark, sf001, out).collect()}
    points = read_table(spark, sf001, "user_points").collect()
    good = {p.user_id: p for p in points
            if p.vector is not None and len(p.vector) == 6 and p.cluster is not None
            and all(x is not None and np.isfinite(x) for x in p.vector)}
    assert set(got) == set(good)
    for uid, line in got.items():
        m = re.fullmatch(r"(\S+) \[([^\]]*)\] (-?\d+)", line)
        assert m and m.group(1) == uid
        vec = [float(x) for x in m.group(2).split(",")]
        assert [np.float64(x).tobytes() for x in vec] == [np.float64(x).tobytes() for x in good[uid].vector]
        assert int(m.group(3)) == good[uid].cluster
    rejected = spark.read.parquet(f"{out}/rejected").count()
    assert rejected == len(points) - len(good)


def _py_parse(line):
    m = re.fullmatch(r"([^ ]+) \[([^ \]]*)\] (-?[0-9]+)", line)
    if not m:
        return None
    nums = m.group(2).split(",")
    if len(nums) != 6 or not all(re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", x) for x in nums):
        return None
    vec = [float(x) for x in nums]
    if not all(np.isfinite(vec)):
        return None
    return m.group(1), vec, int(m.group(3))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_read_assignments_matches_python_parse(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_table(spark, data_dir, "assignment_lines").collect()
    want = []
    for r in lines:
        p = _py_parse(r.line)
        if p:
            want.append((r.line_id, p[0], p[1], p[2]))
    got = [tuple(r) for r in textio.read_assignments(spark, data_dir).collect()]
    assert_same_rows(got, want, digits=17)
    rejects = tf.assignment_line_rejects(read_table(spark, data_dir, "assignment_lines")).count()
    assert rejects == len(lines) - len(want)


def test_assignment_nearest_users_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "assignment_lines").collect()
    pts = [p for p in (_py_parse(r.line) for r in lines) if p]
    scored = sorted((float(np.sqrt(sum((x - 0.5) ** 2 for x in v))), u, c) for u, v, c in pts)
    want = [(i + 1, u, d, c) for i, (d, u, c) in enumerate(scored[:2])]
    got = [tuple(r) for r in textio.assignment_nearest_users(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_aggregation_job_matches_profiles(spark, sf001):
    out = agg.keyword_aggregation_job(spark, sf001)
    expected = duck(sf001).execute(_PROFILES_NO_SPACE_SQL).fetchall()
    assert_same_rows([tuple(r) for r in out.collect()], expected)


def test_aggregation_main_checks_arguments():
    with pytest.raises(SystemExit):
        agg.main(["only-one"])


def test_resume_equals_uninterrupted_run(spark, sf001):
    out = new_work_dir(spark, "test_resume")
    src = table_path(sf001, "search_log")
    assert not agg.run_resumable_aggregation(spark, src, out, units=4, max_units=2)
    # An attempt folder left by a killed run, never committed, must be ignored.
    spark.createDataFrame([("junk\t[x]",)], "value string").write.text(f"{out}/_attempts/profiles-00003-dead")
    assert agg.run_resumable_aggregation(spark, src, out, units=4)
    got = [tuple(r) for r in agg.read_resumable_output(spark, out).collect()]
    expected = duck(sf001).execute(_PROFILES_NO_SPACE_SQL).fetchall()
    assert_same_rows(got, expected)
    assert agg.run_resumable_aggregation(spark, src, out, units=4)
    assert len(got) == len({g[0] for g in got})


def test_bad_lines_are_quarantined(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/assignment_lines.parquet")
    good = textio.read_assignments(spark, sf001, str(tmp_path / "a"))
    bad = spark.read.parquet(str(tmp_path / "a" / "quarantine"))
    assert bad.count() > 0 and good.count() + bad.count() == lines.count()
    textio.read_profiles(spark, sf001, str(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p" / "quarantine")).columns == ["line_id", "line", "reason"]


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    """Made-up texts: a query with a carriage return, and assignment lines that end in a line break."""
    profiles = spark.createDataFrame([("u", ["a\rb", "c"])], "user_id string, keywords array<string>")
    tf.write_profile_lines(profiles, str(tmp_path / "p"))
    assert [tuple(r) for r in tf.read_profiles(tf.read_profile_files(spark, str(tmp_path / "p"))).select("user_id", "keywords").collect()] == [("u", ["a\rb", "c"])]
    line = "u [1,2,3,4,5,6] 1"
    found = tf.read_assignments(spark.createDataFrame([(1, line), (2, line + "\n"), (3, line + "\r")], "line_id long, line string"))
    assert [r.line_id for r in found.collect()] == [1]


def test_aggregation_refuses_any_existing_path(spark, sf001, tmp_path):
    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        agg.run_keyword_aggregation(spark, f"{sf001}/search_log.parquet", str(tmp_path))
