"""What users search next within one sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchkin.operators.keywords import user_queries

#: A search that comes later than this after the last one begins a new sitting.
PAUSE_MINUTES = 30


def next_searches(log: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each search followed by another query of the same user within the pause: ``user_id, query, next_query``.

    Searches are ordered by event time, ties by record id; copies of a record count once and
    rows without event time are left out. Time is cut into slots as long as the pause, so the
    next search lies in the same slot or begins the one after it. A busy user's searches are
    therefore sorted slot by slot in many tasks, never as one group.
    """
    seen = F.struct("logged_at", "record_id", "query")
    slot = F.floor(F.unix_seconds("logged_at") / (60 * pause_minutes))
    searches = (user_queries(log.filter("logged_at IS NOT NULL"), "logged_at").dropDuplicates(["record_id"])
                .select("user_id", slot.alias("slot"), seen.alias("this")))
    within = searches.withColumn("next", F.lead("this").over(Window.partitionBy("user_id", "slot").orderBy("this")))
    ends = searches.groupBy("user_id", "slot").agg(F.min("this").alias("first"), F.max("this").alias("last"))
    across = (ends.select("user_id", "slot", F.col("last").alias("this"))
              .join(ends.select("user_id", (F.col("slot") - 1).alias("slot"), F.col("first").alias("next")), ["user_id", "slot"]))
    soon = F.col("next.logged_at") <= F.col("this.logged_at") + F.make_dt_interval(mins=F.lit(pause_minutes))
    return (within.unionByName(across).filter(soon & (F.col("next.query") != F.col("this.query")))
            .select("user_id", F.col("this.query").alias("query"), F.col("next.query").alias("next_query")))


def next_queries(log: DataFrame, top: int = 5, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Per query the ``top`` queries that most users went on to: ``query, rank, next_query, n_users``.

    Every user counts once for a pair of queries; ties go to the smaller next query.
    """
    reach = next_searches(log, pause_minutes).distinct().groupBy("query", "next_query").agg(F.count("*").alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("n_users").desc(), "next_query"))
    return reach.select("query", rank.alias("rank"), "next_query", "n_users").filter(F.col("rank") <= top)
