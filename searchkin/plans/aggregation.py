"""The keyword aggregation job: raw search log to profile text files.

Two forms:

* :func:`run_keyword_aggregation` - one Spark job. Bad lines and queries
  holding a space go to ``<output>/_quarantine``; profiles are written as
  text under ``<output>/profiles``, each file sorted by user id. Refuses an
  existing output folder.
* :func:`run_resumable_aggregation` - the same result built in units that
  record their progress durably, so a stopped run resumes where it left off.
  Stage one writes the distinct ``(user, query, first_seq)`` pairs,
  partitioned by user bucket; stage two turns one bucket at a time into
  profile files. Every attempt writes into its own fresh folder and becomes
  visible only when its progress marker is written, so a run killed
  mid-unit leaves nothing a reader would pick up, and nothing is deleted.

:func:`run_text_aggregation` does the work of the first on a folder of raw text
files. ``main`` is the command-line entry: ``main([input_path, output_path])`` for
a table, with ``text`` as a third argument for text files.
"""

from __future__ import annotations

import json
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from searchkin.functions.text import log_line_problem, log_query, log_user
from searchkin.operators.keywords import distinct_user_keywords
from searchkin.plans.textio import profiles_without_spaces
from searchkin.session import new_work_dir, path_exists
from searchkin.sources import textfiles as tf
from searchkin.sources.log import read_log, read_log_text
from searchkin.sources.tables import table_path


def quarantine(log: DataFrame) -> DataFrame:
    """Lines the job sets aside: bad lines and queries holding a space."""
    problem = F.coalesce(log_line_problem("line"),
                         F.when(log_query("line").contains(" "), F.lit("query_with_space")))
    return (log.withColumn("reason", problem)
            .filter(F.col("reason").isNotNull())
            .select("record_id", "source_file", "line", "reason"))


def read_profile_output(spark: SparkSession, path: str) -> DataFrame:
    """Written profile files as ``user_id, keywords, n_keywords``."""
    lines = tf.read_lines(spark, path)
    return (lines.select(tf.profile_user("value").alias("user_id"),
                         tf.profile_keywords("value").alias("keywords"))
            .withColumn("n_keywords", F.size("keywords")))


def run_keyword_aggregation(spark: SparkSession, input_path: str, output_path: str,
                            fmt: str = "parquet") -> DataFrame:
    """Run the job once; returns the written profiles read back.

    Refuses an output path that exists, whatever it holds.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path exists: {output_path}")
    log = read_log(spark, input_path, fmt)
    quarantine(log).write.mode("errorifexists").parquet(f"{output_path}/_quarantine")
    profiles, _ = profiles_without_spaces(log)
    tf.write_profile_lines(profiles, f"{output_path}/profiles")
    return read_profile_output(spark, f"{output_path}/profiles")


def run_text_aggregation(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Raw text log files to profile files, read back as ``user_id, keywords, n_keywords``.

    Lines end at a line feed, a carriage return or both. Each user's queries are in string
    order, since lines of different files have no order among them. Bad lines and queries
    holding a space go to ``<output>/_quarantine``. Refuses an existing output path.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path exists: {output_path}")
    log = read_log_text(spark, input_path, line_end=None)
    quarantine(log).write.mode("errorifexists").parquet(f"{output_path}/_quarantine")
    pairs = distinct_user_keywords(log).filter(~F.col("query").contains(" "))
    profiles = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("query")).alias("keywords"))
    tf.write_profile_lines(profiles, f"{output_path}/profiles")
    return read_profile_output(spark, f"{output_path}/profiles")


def main(argv: list[str] | None = None) -> int:
    """Command line: ``input_path output_path [text]``. Raises on any failure."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2 and args[2:] != ["text"]:
        raise SystemExit("usage: keyword_aggregation <input_path> <output_path> [text]")
    spark = SparkSession.builder.getOrCreate()
    run = run_text_aggregation if len(args) == 3 else run_keyword_aggregation
    out = run(spark, args[0], args[1])
    out.limit(1).count()
    return 0


def keyword_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aggregation job over the ``search_log`` table into a fresh folder."""
    return run_keyword_aggregation(spark, table_path(data_dir, "search_log"),
                                   new_work_dir(spark, "keyword_aggregation"))


# ---------------------------------------------------------------- resumable


def _markers(spark: SparkSession, output_path: str) -> list[dict]:
    try:
        rows = (spark.read.option("recursiveFileLookup", "true")
                .schema("value string").text(f"{output_path}/_progress").collect())
    except AnalysisException:
        return []
    return [json.loads(r.value) for r in rows if r.value]


def _mark(spark: SparkSession, output_path: str, record: dict) -> None:
    name = f"{record['unit']}-{uuid.uuid4().hex[:12]}"
    (spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("errorifexists").text(f"{output_path}/_progress/{name}"))


def _committed(spark: SparkSession, output_path: str) -> dict[str, str]:
    """Unit name to the folder of its committed attempt (first commit wins)."""
    done: dict[str, str] = {}
    for rec in sorted(_markers(spark, output_path), key=lambda r: r["committed_at"]):
        done.setdefault(rec["unit"], rec["path"])
    return done


# Stage one hashes users into this many buckets; units are groups of them.
FINE_BUCKETS = 256
# Distinct (user, query) pairs one profile unit aims to handle.
PAIRS_PER_UNIT = 20_000_000
MIN_UNITS = 4


def run_resumable_aggregation(spark: SparkSession, input_path: str, output_path: str,
                              units: int | None = None, max_units: int | None = None,
                              fmt: str = "parquet") -> bool:
    """Run or resume the aggregation; True once every unit is committed.

    Stage one writes the distinct pairs under ``FINE_BUCKETS`` user buckets
    and counts them; the number of profile units is then fixed (``units``, or
    about ``PAIRS_PER_UNIT`` pairs each, at least ``MIN_UNITS``) and recorded
    with the stage's commit, so a resumed run splits the work the same way.
    ``max_units`` bounds how many pending units this call runs (a time box);
    calling again resumes from the recorded progress.
    """
    import time

    done = _committed(spark, output_path)
    ran = 0

    def budget_left() -> bool:
        return max_units is None or ran < max_units

    if "pairs" not in done:
        if not budget_left():
            return False
        attempt = f"{output_path}/_attempts/pairs-{uuid.uuid4().hex[:12]}"
        log = read_log(spark, input_path, fmt)
        quarantine(log).write.parquet(f"{attempt}/quarantine")
        pairs = (log.filter(log_line_problem("line").isNull())
                 .select("record_id", log_user("line").alias("user_id"),
                         log_query("line").alias("query"))
                 .filter(~F.col("query").contains(" "))
                 .groupBy("user_id", "query").agg(F.min("record_id").alias("first_seq"))
                 .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(FINE_BUCKETS))))
        pairs.write.partitionBy("bucket").parquet(f"{attempt}/pairs")
        n_pairs = spark.read.parquet(f"{attempt}/pairs").count()
        chosen = units or min(FINE_BUCKETS, max(MIN_UNITS, -(-n_pairs // PAIRS_PER_UNIT)))
        _mark(spark, output_path, {"unit": "pairs", "path": attempt, "buckets": chosen,
                                   "committed_at": time.time()})
        ran += 1
        done = _committed(spark, output_path)
    pairs_path = done["pairs"]
    pairs_buckets = next(r["buckets"] for r in _markers(spark, output_path)
                         if r["unit"] == "pairs" and r["path"] == pairs_path)
    for b in range(pairs_buckets):
        unit = f"profiles-{b:05d}"
        if unit in done:
            continue
        if not budget_left():
            return False
        attempt = f"{output_path}/_attempts/{unit}-{uuid.uuid4().hex[:12]}"
        part = (spark.read.schema("user_id string, query string, first_seq bigint, bucket bigint")
                .parquet(f"{pairs_path}/pairs").filter(F.pmod(F.col("bucket"), F.lit(pairs_buckets)) == b))
        profiles = (part.groupBy("user_id")
                    .agg(F.sort_array(F.collect_list(F.struct("first_seq", "query"))).alias("e"))
                    .select("user_id", F.col("e.query").alias("keywords")))
        tf.write_profile_lines(profiles, attempt)
        _mark(spark, output_path, {"unit": unit, "path": attempt, "committed_at": time.time()})
        ran += 1
    return True


def read_resumable_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Profiles of every committed unit; raises if the run is unfinished."""
    done = _committed(spark, output_path)
    if "pairs" not in done:
        raise RuntimeError("aggregation has not finished its first stage")
    n = next(r["buckets"] for r in _markers(spark, output_path)
             if r["unit"] == "pairs" and r["path"] == done["pairs"])
    paths = [done.get(f"profiles-{b:05d}") for b in range(n)]
    if any(p is None for p in paths):
        raise RuntimeError("aggregation is unfinished; run it again to resume")
    return read_profile_output(spark, paths)


def read_resumable_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    done = _committed(spark, output_path)
    return spark.read.parquet(f"{done['pairs']}/quarantine")


def keyword_aggregation_resume(spark: SparkSession, data_dir: str,
                               first_run_units: int = 2) -> DataFrame:
    """Stop the resumable job after a few units, restart it, return the output."""
    out = new_work_dir(spark, "keyword_aggregation_resume")
    source = table_path(data_dir, "search_log")
    finished = run_resumable_aggregation(spark, source, out, max_units=first_run_units)
    while not finished:
        finished = run_resumable_aggregation(spark, source, out)
    return read_resumable_output(spark, out)



if __name__ == "__main__":
    raise SystemExit(main())
