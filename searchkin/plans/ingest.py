"""Loading raw log lines into the typed search table, and refreshing profiles.

The search table (``record_id, user_id, query, logged_at, ingested_at,
event_date``) is Parquet partitioned by ``event_date``, the UTC date of the
search. Loading merges by ``record_id``: a line already in the table is not
added again, so loading the same lines twice, or again after a stop, leaves
the table unchanged. Bad lines go to a quarantine table with their reason.
Because a re-delivered line has the same ``logged_at`` as its first copy, the
merge only reads the table partitions of the dates in the incoming batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from searchkin.functions.text import log_line_problem, log_query, log_user
from searchkin.operators import keywords as kw
from searchkin.session import new_work_dir
from searchkin.sources import textfiles as tf
from searchkin.sources import versioned
from searchkin.sources.tables import read_table

SEARCH_TABLE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

QUARANTINE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def checked_rows(log: DataFrame) -> DataFrame:
    """Each log line's fields in the search-table shape, and for a bad line what was ``rejected``."""
    fields = log.select("record_id", log_user("line").alias("user_id"), log_query("line").alias("query"),
                        "logged_at", "ingested_at", "source_file", "line", log_line_problem("line").alias("reason"))
    return fields.select("record_id", "user_id", "query", "logged_at", "ingested_at",
                         utc_date(F.col("logged_at")).alias("event_date"),
                         F.when(F.col("reason").isNotNull(), F.struct("source_file", "line", "reason")).alias("rejected"))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Good lines of :func:`checked_rows` in the search-table shape; copies stay."""
    return checked.filter(F.col("rejected").isNull()).select(*SEARCH_TABLE.fieldNames())


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Bad lines of :func:`checked_rows` with their reason, one row per record id."""
    return (checked.filter(F.col("rejected").isNotNull())
            .select("record_id", "rejected.*")
            .dropDuplicates(["record_id"]))


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge_into_search_table(log: DataFrame, table_path: str, quarantine_path: str) -> int:
    """Merge a batch of raw log rows into the search table; returns rows added.

    New good rows (by ``record_id``) are appended under their ``event_date``;
    new bad rows are appended to the quarantine. Safe to rerun.
    """
    spark = log.sparkSession
    # Both tables are filled from these rows, so that the log is read once. A record id can have a good and a bad line.
    checked = checked_rows(log).dropDuplicates(["record_id", "rejected"]).persist()
    try:
        fresh = rows = typed_rows(checked)
        old = _existing(spark, table_path, SEARCH_TABLE)
        if old is not None:
            dates = [r.event_date for r in rows.select("event_date").distinct().collect()]
            known = [d for d in dates if d is not None]
            scope = F.col("event_date").isin(known) if known else F.lit(False)
            if any(d is None for d in dates):
                scope = scope | F.col("event_date").isNull()
            seen = old.filter(scope).select("record_id", "event_date")
            fresh = rows.join(seen, (rows.record_id == seen.record_id)
                              & rows.event_date.eqNullSafe(seen.event_date), "left_anti")
        added = fresh.count()
        if added or old is None:
            fresh.write.mode("append").partitionBy("event_date").parquet(table_path)
        bad = quarantine_rows(checked)
        old_bad = _existing(spark, quarantine_path, QUARANTINE)
        if old_bad is not None:
            bad = bad.join(old_bad.select("record_id"), "record_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
        return added
    finally:
        checked.unpersist()


def read_search_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SEARCH_TABLE).parquet(table_path).select(*SEARCH_TABLE.fieldNames())


def ingest_search_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log into the search table; loading it again would add nothing."""
    out = out_dir or new_work_dir(spark, "search_table")
    log = read_table(spark, data_dir, "search_log")
    merge_into_search_table(log, f"{out}/searches", f"{out}/quarantine")
    return read_search_table(spark, f"{out}/searches")


# ----------------------------------------------------------------- profile refresh


def latest_profiles(profile_lines: DataFrame) -> DataFrame:
    """Old profiles from profile lines; a user on several lines keeps the last."""
    parsed = tf.read_profiles(profile_lines)
    return (parsed.groupBy("user_id")
            .agg(F.max_by("keywords", "line_id").alias("keywords")))


def refresh_profiles(old: DataFrame, log: DataFrame) -> DataFrame:
    """Append each user's new distinct log queries after its old keywords.

    Old keywords stay first, as written (repeats kept); queries already among
    them are skipped; the rest follow by first occurrence. Queries holding a
    space and bad lines are skipped. ``n_new`` counts appended queries, so a
    second run over the same log appends nothing.
    """
    pairs = (kw.distinct_user_keywords(log)
             .filter(~F.col("query").contains(" "))
             .select("user_id", "query", "first_seq"))
    known = old.select("user_id", F.explode("keywords").alias("query")).distinct()
    fresh = pairs.join(known, ["user_id", "query"], "left_anti")
    appended = (fresh.groupBy("user_id")
                .agg(F.sort_array(F.collect_list(F.struct("first_seq", "query"))).alias("e"))
                .select("user_id", F.col("e.query").alias("new")))
    empty = F.array().cast("array<string>")
    return (old.join(appended, "user_id", "full_outer")
            .select("user_id",
                    F.concat(F.coalesce("keywords", empty), F.coalesce("new", empty)).alias("keywords"),
                    F.size(F.coalesce("new", empty)).cast("int").alias("n_new")))


def profile_refresh_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the log into the written profiles and publish the new table atomically."""
    path = table_dir or new_work_dir(spark, "profiles")
    merged = refresh_profiles(latest_profiles(read_table(spark, data_dir, "profile_lines")),
                              read_table(spark, data_dir, "search_log"))
    version = versioned.publish(merged, path)
    return versioned.read_version(spark, path, version)


INGEST_SEARCH_LOG_SQL = """
SELECT DISTINCT record_id, split_part(line, chr(9), 1) AS user_id, split_part(line, chr(9), 2) AS query,
       logged_at, ingested_at, CAST(timezone('UTC', logged_at) AS DATE) AS event_date
FROM search_log
WHERE position(chr(9) IN line) > 0 AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""

PROFILE_REFRESH_MERGE_SQL = """
WITH prof AS (
  SELECT line_id, split_part(line, chr(9), 1) AS user_id,
         list_filter(string_split(substr(line, position(chr(9) IN line) + 1), ' '), lambda t: t <> '') AS kws
  FROM profile_lines WHERE position(chr(9) IN line) > 0),
old AS (SELECT user_id, arg_max(kws, line_id) AS kws FROM prof GROUP BY user_id),
good AS (
  SELECT record_id, split_part(line, chr(9), 1) AS user_id, split_part(line, chr(9), 2) AS query
  FROM search_log
  WHERE position(chr(9) IN line) > 0 AND split_part(line, chr(9), 1) <> ''
    AND split_part(line, chr(9), 2) <> '' AND position(' ' IN split_part(line, chr(9), 2)) = 0),
pairs AS (SELECT user_id, query, min(record_id) AS first_seq FROM good GROUP BY user_id, query),
fresh AS (SELECT p.* FROM pairs p LEFT JOIN old o ON o.user_id = p.user_id
          WHERE o.kws IS NULL OR NOT list_contains(o.kws, p.query)),
new AS (SELECT user_id, list(query ORDER BY first_seq) AS new FROM fresh GROUP BY user_id)
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       list_concat(coalesce(o.kws, []::VARCHAR[]), coalesce(n.new, []::VARCHAR[])) AS keywords,
       coalesce(len(n.new), 0)::INTEGER AS n_new
FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id
"""
