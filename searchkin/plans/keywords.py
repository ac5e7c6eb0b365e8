"""Named keyword-profile jobs over a directory of tables.

Each function takes a session and the folder holding the tables and returns
the job's result as a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchkin.operators import keywords as kw
from searchkin.sources import log as logsrc
from searchkin.sources.tables import read_table

# Good log lines as (record_id, user_id, query), in DuckDB SQL.
_GOOD_LINES_SQL = """
good AS (
  SELECT record_id, source_file, logged_at,
         split_part(line, chr(9), 1) AS user_id,
         split_part(line, chr(9), 2) AS query
  FROM search_log
  WHERE position(chr(9) IN line) > 0
    AND split_part(line, chr(9), 1) <> ''
    AND split_part(line, chr(9), 2) <> ''
),
pairs AS (
  SELECT user_id, query, min(record_id) AS first_seq, count(*) AS n_rows
  FROM good GROUP BY user_id, query
)"""


def read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good log line as ``seq, user_id, query, logged_at``."""
    return logsrc.read_query_log(read_table(spark, data_dir, "search_log"), on_bad="drop")


READ_QUERY_LOG_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT record_id AS seq, user_id, query, logged_at FROM good
"""


def bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed log line with the reason it is unusable."""
    return logsrc.bad_log_lines(read_table(spark, data_dir, "search_log"))


BAD_LOG_LINES_SQL = """
SELECT record_id, source_file, line,
       CASE WHEN position(chr(9) IN line) = 0 THEN 'no_tab'
            WHEN split_part(line, chr(9), 1) = '' THEN 'empty_user'
            ELSE 'empty_query' END AS reason
FROM search_log
WHERE position(chr(9) IN line) = 0
   OR split_part(line, chr(9), 1) = ''
   OR split_part(line, chr(9), 2) = ''
"""


def distinct_user_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct user and query, with first record id and count."""
    return kw.distinct_user_keywords(read_table(spark, data_dir, "search_log"))


DISTINCT_USER_KEYWORDS_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT user_id, query, first_seq, n_rows FROM pairs
"""


def keyword_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct queries in first-seen order."""
    return kw.keyword_profiles(read_table(spark, data_dir, "search_log"))


KEYWORD_PROFILES_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT user_id, list(query ORDER BY first_seq) AS keywords,
       count(*)::INTEGER AS n_keywords
FROM pairs GROUP BY user_id
"""


def keyword_profiles_capped(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    """Keyword profiles cut to the first ``cap`` distinct queries per user."""
    return kw.keyword_profiles_capped(read_table(spark, data_dir, "search_log"), cap=cap)


KEYWORD_PROFILES_CAPPED_SQL = f"""
WITH {_GOOD_LINES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_seq) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n_distinct
  FROM pairs
)
SELECT user_id, list(query ORDER BY first_seq) FILTER (WHERE rn <= 1000) AS keywords,
       max(n_distinct) AS n_distinct, max(n_distinct) > 1000 AS truncated
FROM ranked GROUP BY user_id
"""


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct keyword across profiles, with users and rows using it."""
    return kw.keyword_vocabulary(read_table(spark, data_dir, "search_log"))


KEYWORD_VOCABULARY_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT query AS word, count(*) AS n_users, sum(n_rows)::BIGINT AS n_rows
FROM pairs GROUP BY query
"""


def unknown_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched keywords the saved embedding lacks, with their user reach."""
    return kw.unknown_keywords(read_table(spark, data_dir, "search_log"),
                               read_table(spark, data_dir, "keyword_vectors"))


UNKNOWN_KEYWORDS_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT query AS word, count(*) AS n_users
FROM pairs
WHERE query NOT IN (SELECT word FROM keyword_vectors)
GROUP BY query
"""


def identical_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of queries searched by two or more users, with their size."""
    return kw.identical_profile_groups(read_table(spark, data_dir, "search_log"))


IDENTICAL_PROFILE_GROUPS_SQL = f"""
WITH {_GOOD_LINES_SQL},
sets AS (SELECT user_id, list_sort(list(query)) AS queries FROM pairs GROUP BY user_id)
SELECT queries, count(*) AS n_users, min(user_id) AS first_user, max(user_id) AS last_user
FROM sets GROUP BY queries HAVING count(*) >= 2
"""


def match_unknown_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched queries that the saved embedding knows only under another spelling."""
    return kw.match_unknown_queries(read_table(spark, data_dir, "search_log"), read_table(spark, data_dir, "keyword_vectors"))
