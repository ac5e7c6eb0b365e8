"""The two text formats exchanged between jobs.

Profile lines::

    user_id<TAB>query query ...

Queries are separated by one or two spaces; the format cannot hold a query
that contains a space. Files are sorted by user id within each file.

Assignment lines::

    user_id [v1,v2,v3,v4,v5,v6] cluster

Numbers are in Java double notation (``7.5E-4``, ``-0.0``), with enough
digits that parsing gives back the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.text import TAB, profile_keywords, profile_user
from searchkin.functions.vectors import DIM, is_valid_vector

# One number of an assignment line: decimal with an optional exponent.
NUMBER = r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def assignment_line_pattern(dim: int = DIM) -> str:
    """A well-formed assignment line: id without spaces, ``dim`` numbers, cluster."""
    return rf"^[^ ]+ \[{NUMBER}(?:,{NUMBER}){{{dim - 1}}}\] -?[0-9]+\z"


# Only a line feed ends a line: a query may hold a carriage return.
LINE_END = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``value``."""
    return spark.read.schema("value string").text(path, lineSep=LINE_END)


def read_assignment_files(spark: SparkSession, path: str) -> DataFrame:
    """Read assignment text files as ``line_id, source_file, line``."""
    return (read_lines(spark, path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("source_file"),
                    F.col("value").alias("line")))


def read_profiles(lines: DataFrame) -> DataFrame:
    """Parse profile lines into ``line_id, user_id, keywords``.

    Lines without a tab are left out; :func:`profile_line_rejects` lists them.
    """
    return (lines.filter(F.instr("line", TAB) > 0)
            .select("line_id", profile_user("line").alias("user_id"),
                    profile_keywords("line").alias("keywords")))


def profile_line_rejects(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.instr("line", TAB) == 0)
            .select("line_id", "line", F.lit("no_tab").alias("reason")))


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Read profile text files as ``line_id, source_file, line``."""
    return (read_lines(spark, path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("source_file"),
                    F.col("value").alias("line")))


def profile_line(user_id: str = "user_id", keywords: str = "keywords"):
    return F.concat(F.col(user_id), F.lit(TAB), F.array_join(F.col(keywords), " "))


def write_profile_lines(profiles: DataFrame, path: str) -> None:
    """Write ``user_id, keywords`` rows as profile text files.

    Every output file is sorted by user id. Rows arrive hash-partitioned by
    user from the profile aggregation, so this adds a local sort and no
    shuffle. Fails when ``path`` already exists.
    """
    (profiles.select("user_id", profile_line().alias("value"))
     .sortWithinPartitions("user_id")
     .select("value")
     .write.mode("errorifexists").text(path, lineSep=LINE_END))


def read_written_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written profile files as ``user_id, line``."""
    return (read_lines(spark, path)
            .select(profile_user("value").alias("user_id"), F.col("value").alias("line")))


def assignment_line(dim: int = DIM):
    return F.concat_ws(" ", F.col("user_id"), F.to_json(F.col("vector")),
                       F.col("cluster").cast("string"))


def assignment_rejects(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows that cannot be written as assignment lines, with the reason."""
    reason = (F.when(~is_valid_vector("vector", dim), F.lit("invalid_vector"))
              .when(F.col("cluster").isNull(), F.lit("null_cluster"))
              .when(F.col("user_id").isNull() | (F.col("user_id") == "")
                    | F.col("user_id").contains(" "), F.lit("bad_user_id")))
    return points.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def writable_assignments(points: DataFrame, dim: int = DIM) -> DataFrame:
    ok = (is_valid_vector("vector", dim) & F.col("cluster").isNotNull()
          & F.col("user_id").isNotNull() & (F.col("user_id") != "")
          & ~F.col("user_id").contains(" "))
    return points.filter(ok)


def write_assignment_lines(points: DataFrame, path: str, dim: int = DIM) -> None:
    """Write valid labelled points as assignment text part files."""
    (writable_assignments(points, dim)
     .select(assignment_line(dim).alias("value"))
     .write.mode("errorifexists").text(path, lineSep=LINE_END))


def parse_assignment_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Parse assignment lines; adds ``user_id, vector, cluster, reason``.

    ``reason`` is null for a good line. Good means exactly the written form
    (one pattern checks the shape, the count of numbers and their syntax),
    finite numbers and a cluster that fits an int; raw row strings, lines
    without a cluster, other counts of numbers and NaN are rejected. Each
    part is parsed once, so the plan stays small when the reject filter is
    pushed down to the scan.
    """
    shaped = F.col("line").rlike(assignment_line_pattern(dim))
    fields = F.split(F.col("line"), " ", 3)
    numbers = F.split(F.translate(F.get(fields, 1), "[]", ""), ",", -1)
    vector = F.transform(numbers, lambda x: x.try_cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    parsed = lines.select(
        "*",
        F.when(shaped, F.get(fields, 0)).alias("user_id"),
        F.when(shaped, vector).alias("vector"),
        F.when(shaped, F.get(fields, 2).try_cast("int")).alias("cluster"),
        F.when(~shaped, F.lit("malformed"))
        .when(~finite, F.lit("non_finite"))
        .when(F.get(fields, 2).try_cast("int").isNull(), F.lit("bad_cluster")).alias("reason"))
    return parsed


def read_assignments(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Good assignment lines as ``line_id, user_id, vector, cluster``."""
    return (parse_assignment_lines(lines, dim)
            .filter(F.col("reason").isNull())
            .select("line_id", "user_id", "vector", "cluster"))


def assignment_line_rejects(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Malformed assignment lines with ``line_id`` and reason."""
    return (parse_assignment_lines(lines, dim)
            .filter(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))
