"""Named jobs that write and read the profile and assignment text formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.operators import keywords as kw
from searchkin.operators import search
from searchkin.plans.points import CENTRE_PROBE
from searchkin.session import new_work_dir
from searchkin.sources import textfiles as tf
from searchkin.sources.tables import read_table


def profiles_without_spaces(log: DataFrame):
    """Split distinct log pairs into writable profiles and rejected pairs.

    A query holding a space cannot be written in the profile format; such
    pairs are rejected. Returns ``(profiles, rejected_pairs)``.
    """
    pairs = kw.distinct_user_keywords(log)
    has_space = F.col("query").contains(" ")
    rejected = pairs.filter(has_space).select("user_id", "query", "first_seq")
    profiles = (pairs.filter(~has_space)
                .groupBy("user_id")
                .agg(F.sort_array(F.collect_list(F.struct("first_seq", "query"))).alias("e"))
                .select("user_id", F.col("e.query").alias("keywords")))
    return profiles, rejected


def write_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build profiles from the log, write them as text and read the lines back.

    Queries holding a space go to ``<out>/rejected_queries``; profile files go
    to ``<out>/profiles``, each sorted by user id.
    """
    out = out_dir or new_work_dir(spark, "write_profiles")
    profiles, rejected = profiles_without_spaces(read_table(spark, data_dir, "search_log"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_queries")
    tf.write_profile_lines(profiles, f"{out}/profiles")
    return tf.read_written_profiles(spark, f"{out}/profiles")


def read_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile lines parsed into user id and keyword array.

    Lines without a tab go to ``<out>/quarantine``.
    """
    lines = read_table(spark, data_dir, "profile_lines")
    out = out_dir or new_work_dir(spark, "read_profiles")
    tf.profile_line_rejects(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return tf.read_profiles(lines)


READ_PROFILES_SQL = """
SELECT line_id, split_part(line, chr(9), 1) AS user_id,
       list_filter(string_split(substr(line, position(chr(9) IN line) + 1), ' '), lambda t: t <> '') AS keywords
FROM profile_lines WHERE position(chr(9) IN line) > 0
"""


def write_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid labelled user points as assignment lines and read them back.

    Rows with a bad vector or no cluster go to ``<out>/rejected``.
    """
    out = out_dir or new_work_dir(spark, "write_assignments")
    points = read_table(spark, data_dir, "user_points")
    tf.assignment_rejects(points).write.mode("errorifexists").parquet(f"{out}/rejected")
    tf.write_assignment_lines(points, f"{out}/assignments")
    lines = tf.read_lines(spark, f"{out}/assignments")
    return lines.select(F.get(F.split("value", " ", 2), 0).alias("user_id"),
                        F.col("value").alias("line"))


def read_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good assignment lines as user id, vector and cluster.

    Malformed lines go to ``<out>/quarantine`` with the reason.
    """
    lines = read_table(spark, data_dir, "assignment_lines")
    out = out_dir or new_work_dir(spark, "read_assignments")
    tf.assignment_line_rejects(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return tf.read_assignments(lines)


def assignment_nearest_users(spark: SparkSession, data_dir: str, k: int = 2,
                             out_dir: str | None = None) -> DataFrame:
    """The two users of the assignment lines nearest to the centre probe; bad lines are quarantined."""
    points = read_assignments(spark, data_dir, out_dir)
    return (search.k_nearest(points, CENTRE_PROBE, k, keep=("cluster",))
            .select("rank", "user_id", "distance", "cluster"))
