"""Reports that describe users and their groups by what they search for.

``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchkin.functions.text import log_line_problem, log_query, log_user
from searchkin.functions.vectors import is_valid_vector
from searchkin.operators import keywords as kw
from searchkin.operators import sittings
from searchkin.plans import neighbours
from searchkin.plans.ingest import checked_rows, typed_rows
from searchkin.plans.keywords import _GOOD_LINES_SQL
from searchkin.plans.points import _sql_valid
from searchkin.session import cut_lineage
from searchkin.sources.tables import read_table
from searchkin.sources.textfiles import read_profiles


def top_keywords_per_cluster(pairs: DataFrame, points: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` queries searched by the most users of each stored cluster.

    ``pairs``: distinct ``user_id, query``; ``points``: ``user_id, vector,
    cluster``. Users with an invalid vector or no label are left out. Ties go
    to the smaller query. ``share`` is the fraction of the cluster's users who
    searched the query. The per-cluster ranking is a ``row_number`` limit,
    applied inside each task before the shuffle, so a cluster holding most
    users ships at most ``top`` rows per task.
    """
    labels = (points.filter(is_valid_vector("vector") & F.col("cluster").isNotNull())
              .select("user_id", "cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_users"))
    reach = (pairs.join(labels, "user_id")
             .groupBy("cluster", "query").agg(F.count(F.lit(1)).alias("n_users")))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("n_users").desc(), "query"))
    best = reach.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
    return (best.join(sizes, "cluster")
            .select("cluster", "rank", "query", "n_users",
                    (F.col("n_users") / F.col("cluster_users")).alias("share")))


def cluster_top_keywords(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each stored cluster's ten most searched queries and their user share."""
    pairs = kw.distinct_user_keywords(read_table(spark, data_dir, "search_log")).select("user_id", "query")
    return top_keywords_per_cluster(pairs, read_table(spark, data_dir, "user_points"), top)


CLUSTER_TOP_KEYWORDS_SQL = f"""
WITH {_GOOD_LINES_SQL},
labels AS (SELECT user_id, cluster FROM user_points WHERE {_sql_valid('vector')} AND cluster IS NOT NULL),
sizes AS (SELECT cluster, count(*) AS cluster_users FROM labels GROUP BY cluster),
reach AS (SELECT l.cluster, p.query, count(*) AS n_users FROM pairs p JOIN labels l USING (user_id)
          GROUP BY l.cluster, p.query),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n_users DESC, query) AS rank FROM reach)
SELECT r.cluster, r.rank::INTEGER AS rank, r.query, r.n_users, r.n_users / s.cluster_users AS share
FROM ranked r JOIN sizes s USING (cluster) WHERE r.rank <= 10
"""


def daily_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date and query: distinct users and searches (copies once).

    Late rows count under their own event date; rows without an event time
    form the null date.
    """
    rows = typed_rows(checked_rows(read_table(spark, data_dir, "search_log"))).dropDuplicates(["record_id"])
    return (rows.groupBy("event_date", "query")
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_searches")))


DAILY_QUERY_REACH_SQL = """
WITH rows AS (
  SELECT DISTINCT record_id, split_part(line, chr(9), 1) AS user_id, split_part(line, chr(9), 2) AS query,
         CAST(timezone('UTC', logged_at) AS DATE) AS event_date
  FROM search_log
  WHERE position(chr(9) IN line) > 0 AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> '')
SELECT event_date, query, count(DISTINCT user_id) AS n_users, count(*) AS n_searches
FROM rows GROUP BY event_date, query
"""


def activity_per_user(log: DataFrame) -> DataFrame:
    """Searches, distinct queries, first and last event time and share of late rows of each user.

    Copies of a record count once. A search is late when it arrived more than an hour
    after it happened; searches without an event time have no part in that share.
    Queries are counted by ``(user, query)`` first, so a user with a large share of the
    log is spread over many tasks.
    """
    good = log.filter(log_line_problem("line").isNull())
    rows = good.select("record_id", log_user("line").alias("user_id"), log_query("line").alias("query"),
                       "logged_at", "ingested_at").dropDuplicates(["record_id"])
    late = F.col("ingested_at") > F.col("logged_at") + F.expr("interval 1 hour")
    pairs = rows.groupBy("user_id", "query").agg(
        F.count("*").alias("n"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
        F.count("logged_at").alias("timed"), F.count_if(late).alias("late"))
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("n_searches"), F.count("*").alias("n_queries"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("late_share"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much, when and how punctually logged each user searched."""
    return activity_per_user(read_table(spark, data_dir, "search_log"))


def shared_queries(near: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds to ``user_id, rank, neighbour_id`` how many queries both searched, and how many each did.

    ``pairs``: distinct ``user_id, query``. Each pair of users is compared once, whichever
    directions it is listed in, and only the shorter of both lists is copied for it.
    """
    listed = near.select("user_id", "rank", "neighbour_id", F.least("user_id", "neighbour_id").alias("a"),
                         F.greatest("user_id", "neighbour_id").alias("b"))
    counts = pairs.groupBy("user_id").agg(F.count("*").alias("n_queries"))
    sizes = [counts.select(F.col("user_id").alias(x), F.col("n_queries").alias(f"n_{x}")) for x in "ab"]
    couples = listed.select("a", "b").distinct().join(sizes[0], "a").join(sizes[1], "b")
    shorter = F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b"))
    longer = F.when(F.col("n_a") <= F.col("n_b"), F.col("b")).otherwise(F.col("a"))
    copied = couples.select("a", "b", shorter.alias("user_id"), longer.alias("longer")).join(pairs, "user_id")
    both = copied.drop("user_id").join(pairs.withColumnRenamed("user_id", "longer"), ["longer", "query"])
    shared = both.groupBy("a", "b").agg(F.count("*").alias("n_shared"))
    out = (listed.join(shared, ["a", "b"], "left").join(counts, "user_id", "left")
           .join(counts.select(F.col("user_id").alias("neighbour_id"), F.col("n_queries").alias("n_neighbour_queries")),
                 "neighbour_id", "left"))
    return out.select("user_id", "rank", "neighbour_id",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_shared", "n_queries", "n_neighbour_queries")])


def neighbour_overlap(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Whether users with close vectors search alike: shared queries of each user and its ``k`` nearest."""
    near = cut_lineage(neighbours.knn_self_join(spark, data_dir, k).select("user_id", "rank", "neighbour_id"))
    pairs = cut_lineage(kw.distinct_user_keywords(read_table(spark, data_dir, "search_log")).select("user_id", "query"))
    return shared_queries(near, pairs)


def next_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query the five that most users searched next in the same sitting."""
    return sittings.next_queries(read_table(spark, data_dir, "search_log"))


NEXT_QUERIES_SQL = f"""
WITH {_GOOD_LINES_SQL},
searches AS (SELECT DISTINCT record_id, user_id, query, logged_at FROM good WHERE logged_at IS NOT NULL),
steps AS (SELECT user_id, query, logged_at, lead(query) OVER w AS next_query, lead(logged_at) OVER w AS next_at
          FROM searches WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, record_id)),
reach AS (SELECT query, next_query, count(DISTINCT user_id) AS n_users FROM steps
          WHERE next_at <= logged_at + INTERVAL 30 MINUTE AND next_query <> query GROUP BY query, next_query),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY n_users DESC, next_query) AS rank FROM reach)
SELECT query, rank::INTEGER AS rank, next_query, n_users FROM ranked WHERE rank <= 5
"""


def compare_user_stages(log: DataFrame, profile_lines: DataFrame, points: DataFrame) -> DataFrame:
    """Per user what the log, the written profiles and the vector table hold of it.

    ``n_missing``: its log queries that its profile lacks; ``n_surplus``: its profile keywords
    that the log lacks. Queries with a space are left out, since profile text can't hold them.
    All three sources are summed by user and query first, so a user with a large share of the
    log is spread over many tasks.
    """
    no, yes = F.lit(False), F.lit(True)
    searched = (kw.user_queries(log).filter(~F.contains("query", F.lit(" ")))
                .select("user_id", "query", yes.alias("in_log"), no.alias("in_profiles"), no.alias("has_vector")))
    written = (read_profiles(profile_lines).filter("user_id <> ''")
               .select("user_id", F.explode_outer("keywords").alias("query"), no.alias("in_log"), yes.alias("in_profiles"), no.alias("has_vector")))
    placed = points.select("user_id", F.lit(None).cast("string").alias("query"), no.alias("in_log"), no.alias("in_profiles"),
                           F.coalesce(is_valid_vector("vector"), no).alias("has_vector"))
    flags = [F.bool_or(c).alias(c) for c in ("in_log", "in_profiles", "has_vector")]
    pairs = searched.unionByName(written).unionByName(placed).groupBy("user_id", "query").agg(*flags)
    is_query = F.col("query").isNotNull()
    return pairs.groupBy("user_id").agg(*flags, F.count_if(is_query & ~F.col("in_profiles")).alias("n_missing"),
                                        F.count_if(is_query & ~F.col("in_log")).alias("n_surplus"))


def reconcile_user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that the profiles or vectors lost or hold in an outdated state, next to all others."""
    return compare_user_stages(*[read_table(spark, data_dir, t) for t in ("search_log", "profile_lines", "user_points")])


RECONCILE_USER_STAGES_SQL = f"""
WITH {_GOOD_LINES_SQL},
l AS (SELECT user_id, query FROM pairs WHERE NOT contains(query, ' ')),
lines AS (SELECT split_part(line, chr(9), 1) AS user_id, string_split(substr(line, position(chr(9) IN line) + 1), ' ') AS words
          FROM profile_lines WHERE position(chr(9) IN line) > 1),
p AS (SELECT DISTINCT user_id, query FROM (SELECT user_id, unnest(words) AS query FROM lines) WHERE query <> ''),
missing AS (SELECT user_id, count(*) AS n FROM (SELECT * FROM l EXCEPT SELECT * FROM p) GROUP BY user_id),
surplus AS (SELECT user_id, count(*) AS n FROM (SELECT * FROM p EXCEPT SELECT * FROM l) GROUP BY user_id),
users AS (SELECT user_id FROM l UNION SELECT user_id FROM lines UNION SELECT user_id FROM user_points)
SELECT user_id, user_id IN (SELECT user_id FROM l) AS in_log, user_id IN (SELECT user_id FROM lines) AS in_profiles,
       user_id IN (SELECT user_id FROM user_points WHERE {_sql_valid('vector')}) AS has_vector,
       coalesce(m.n, 0) AS n_missing, coalesce(s.n, 0) AS n_surplus
FROM users LEFT JOIN missing m USING (user_id) LEFT JOIN surplus s USING (user_id)
"""
