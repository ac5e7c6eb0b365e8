"""Keyword profiles: what each user has searched for.

All operators start from the good lines of a search log (see
:mod:`searchkin.sources.log`) and compare ids and queries exactly: case,
white space and Unicode form matter.

Scale notes. Every operator first reduces the log to distinct
``(user_id, query)`` pairs, a shuffle keyed on both columns, so a user with a
huge share of the log (a crawler id) is spread over many tasks. Later steps
only move those pairs, never raw lines, and use map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchkin.functions.search_key import with_search_key
from searchkin.functions.text import is_good_log_line, log_query, log_user


def user_queries(log: DataFrame, *more: str) -> DataFrame:
    """``record_id, user_id, query`` for every good log line, and any ``more`` columns of the log."""
    return (log.filter(is_good_log_line("line"))
            .select("record_id",
                    log_user("line").alias("user_id"),
                    log_query("line").alias("query"), *more))


def distinct_user_keywords(log: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, query)``.

    ``first_seq`` is the smallest record id carrying the pair, ``n_rows`` the
    number of log rows carrying it, re-delivered copies included.
    """
    return (user_queries(log)
            .groupBy("user_id", "query")
            .agg(F.min("record_id").alias("first_seq"),
                 F.count(F.lit(1)).alias("n_rows")))


def _ordered_queries(pairs: DataFrame, order_col: str = "first_seq") -> DataFrame:
    """Collect each user's queries ordered by ``order_col`` (then by query)."""
    return (pairs.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(order_col, "query")))
                 .alias("entries"))
            .select("user_id", F.col("entries.query").alias("keywords")))


def profiles_from_pairs(pairs: DataFrame) -> DataFrame:
    """Keyword profiles from distinct ``user_id, query, first_seq`` rows."""
    return _ordered_queries(pairs).withColumn("n_keywords", F.size("keywords"))


def keyword_profiles(log: DataFrame) -> DataFrame:
    """Each user's distinct queries in first-seen order.

    Re-delivered rows change nothing. The list is one row per user however
    long it grows; :func:`keyword_profiles_capped` bounds it.
    """
    return profiles_from_pairs(distinct_user_keywords(log))


def keyword_profiles_capped(log: DataFrame, cap: int = 1000) -> DataFrame:
    """Keyword profiles cut to each user's first ``cap`` distinct queries.

    ``n_distinct`` is the full number of distinct queries and ``truncated``
    tells whether the cap cut the list. The per-user ranking is a
    ``row_number() <= cap`` filter, which Spark plans as a partial group limit
    before the shuffle, so a crawler id ships at most ``cap`` rows per task.
    """
    if cap <= 0:
        raise ValueError("cap must be positive")
    pairs = distinct_user_keywords(log).select("user_id", "query", "first_seq")
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("first_seq"))
    head = pairs.withColumn("rank", rank).filter(F.col("rank") <= cap)
    lists = _ordered_queries(head)
    return (lists.join(counts, "user_id")
            .select("user_id", "keywords", "n_distinct",
                    (F.col("n_distinct") > cap).alias("truncated")))


def keyword_vocabulary(log: DataFrame) -> DataFrame:
    """Every distinct query in any profile, with its reach.

    ``n_users`` counts users whose profile holds it; ``n_rows`` counts the log
    rows carrying it, copies included. No minimum count.
    """
    return (distinct_user_keywords(log)
            .groupBy(F.col("query").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.sum("n_rows").alias("n_rows")))


def unknown_keywords(log: DataFrame, keyword_vectors: DataFrame) -> DataFrame:
    """Queries with no embedding row of exactly the same word, by reach."""
    reach = (distinct_user_keywords(log)
             .groupBy(F.col("query").alias("word"))
             .agg(F.count(F.lit(1)).alias("n_users")))
    known = keyword_vectors.select("word")
    return reach.join(known, "word", "left_anti")


def identical_profile_groups(log: DataFrame) -> DataFrame:
    """Groups of at least two users whose sets of distinct queries are equal.

    Each user's set is first reduced to a fingerprint (size and two XOR-folded
    64-bit hashes), which equal sets always share. Only users whose
    fingerprint is shared by another user get their sorted query array built,
    and the final grouping is on that exact array, so a fingerprint collision
    can never merge different sets, and a crawler's huge unique set is never
    materialised.
    """
    pairs = distinct_user_keywords(log).select("user_id", "query")
    prints = (pairs.groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("fp_size"),
                   F.bit_xor(F.xxhash64("query")).alias("fp_a"),
                   F.bit_xor(F.hash("query")).alias("fp_b")))
    shared = (prints.groupBy("fp_size", "fp_a", "fp_b")
              .agg(F.count(F.lit(1)).alias("fp_users"))
              .filter(F.col("fp_users") >= 2)
              .drop("fp_users"))
    candidates = prints.join(shared, ["fp_size", "fp_a", "fp_b"], "left_semi").select("user_id")
    sets = (pairs.join(candidates, "user_id", "left_semi")
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_list("query")).alias("queries")))
    return (sets.groupBy("queries")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.min("user_id").alias("first_user"),
                 F.max("user_id").alias("last_user"))
            .filter(F.col("n_users") >= 2))


def match_unknown_queries(log: DataFrame, keyword_vectors: DataFrame) -> DataFrame:
    """Queries without an embedding row that are a known word typed differently: ``query, word, n_users``.

    Case, white space, full-width characters and split accents make no difference. Of
    several such words the smallest is taken; queries without one give no row.
    """
    unknown = with_search_key(unknown_keywords(log, keyword_vectors).withColumnRenamed("word", "query"), "query")
    known = with_search_key(keyword_vectors.select("word"), "word").groupBy("search_key").agg(F.min("word").alias("word"))
    return unknown.join(known, "search_key").select("query", "word", "n_users")
