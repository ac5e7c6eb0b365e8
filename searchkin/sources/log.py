"""Scanning raw search-log lines.

A log line is tab-separated: field 0 is the user id, field 1 the query (a
whole query, brackets and all), and later fields (rank, click order, url) are
ignored. Ids and queries stay strings, byte for byte: ids carry leading zeros,
dots and ``%u`` escapes that a numeric cast would corrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchkin.functions.text import log_line_problem, log_query, log_user
from searchkin.schemas import SEARCH_LOG

ON_BAD = ("drop", "error")


def read_log_text(spark: SparkSession, path: str, line_end: str | None = "\n") -> DataFrame:
    """Read plain-text log files into the search-log table shape.

    With ``line_end=None`` a line feed, a carriage return or both together end a line.

    The schema is declared (one string column), never inferred. ``record_id``
    increases along each file, ``source_file`` names the file; the times are
    unknown for raw text and left null.
    """
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path, lineSep=line_end)
    return lines.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.input_file_name().alias("source_file"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("logged_at"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a search log stored as a Parquet table or as raw text files."""
    if fmt == "parquet":
        return spark.read.schema(SEARCH_LOG).parquet(path)
    if fmt == "text":
        return read_log_text(spark, path)
    raise ValueError(f"unknown log format {fmt!r}")


def with_problem(log: DataFrame) -> DataFrame:
    return log.withColumn("problem", log_line_problem("line"))


def read_query_log(log: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Project each good log line to ``seq, user_id, query, logged_at``.

    ``seq`` is the line's ``record_id``. Re-delivered copies stay separate
    rows. ``on_bad="drop"`` skips malformed lines; ``on_bad="error"`` fails
    the job on the first one, naming its record id and reason.
    """
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    checked = with_problem(log)
    if on_bad == "drop":
        kept = checked.filter(F.col("problem").isNull())
    else:
        message = F.concat(F.lit("bad log line, record_id="),
                           F.col("record_id").cast("string"),
                           F.lit(", reason="), F.col("problem"))
        kept = checked.filter(F.when(F.col("problem").isNull(), F.lit(True))
                              .otherwise(F.raise_error(message)))
    return kept.select(
        F.col("record_id").alias("seq"),
        log_user("line").alias("user_id"),
        log_query("line").alias("query"),
        "logged_at",
    )


def bad_log_lines(log: DataFrame) -> DataFrame:
    """Every malformed line with the reason it yields no user and query.

    Reasons, first match wins: ``no_tab`` (empty and blank lines included),
    ``empty_user``, ``empty_query``. Re-delivered copies are listed each time.
    """
    return (with_problem(log)
            .filter(F.col("problem").isNotNull())
            .select("record_id", "source_file", "line",
                    F.col("problem").alias("reason")))
