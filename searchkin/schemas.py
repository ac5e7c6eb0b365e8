"""Declared schemas of the tables the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

VECTOR = T.ArrayType(T.DoubleType())

SEARCH_LOG = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PROFILE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

ASSIGNMENT_LINES = PROFILE_LINES

KEYWORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", VECTOR),
])

CENTROIDS = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", VECTOR),
])

USER_POINTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("vector", VECTOR),
    T.StructField("cluster", T.IntegerType()),
])

POINT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("vector", VECTOR),
    T.StructField("user_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("vector", VECTOR),
])

TABLES = {
    "search_log": SEARCH_LOG,
    "profile_lines": PROFILE_LINES,
    "assignment_lines": ASSIGNMENT_LINES,
    "keyword_vectors": KEYWORD_VECTORS,
    "centroids": CENTROIDS,
    "user_points": USER_POINTS,
    "point_changes": POINT_CHANGES,
    "probes": PROBES,
}
