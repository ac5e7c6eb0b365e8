"""Drop boilerplate lines: those that a large share of a site's pages have.

Per site, the pages that contain a line are divided by all its pages. Lines above
the ratio go, from every page. Lines are compared by a 64-bit hash within their site,
without the white space around them. Pages with the same lines count as one, so that
copies of a page don't make its own lines look like boilerplate.

Blank lines stay and count for nothing. Null texts stay null. Documents without a
site count as one site. Repeated documents are returned each. An empty table gives an
empty result, and further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import free_name, read_documents
from searchkin.session import cut_lineage

#: A line on more than this share of a site's pages is boilerplate.
RATIO = 0.05
#: Fewer pages than this prove nothing, however small the site.
LEAST_PAGES = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = RATIO) -> DataFrame:
    """Per site the hashes of its boilerplate lines: ``site, lines``.

    A site has at most its mean number of lines a page, divided by ``ratio``, of them.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_hash))
    pages = docs.select(_site(site).alias("site"), lines.alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("found"))
    often = counts.filter(F.col("found") >= LEAST_PAGES).join(totals, "site").filter(F.col("found") > ratio * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, dropped: str = "_dropped") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number in ``dropped``.

    A column already called ``dropped`` is replaced; all others stay, whatever their names.
    """
    own, known, kept = (free_name(docs, name) for name in ("_site", "_known", "_kept"))
    often = cut_lineage(boilerplate_lines(docs, site, ratio)).select(F.col("site").alias(own), F.col("lines").alias(known))
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(known, _line_hash(x)))
    out = docs.withColumn(own, _site(site)).join(often, own, "left").withColumn(kept, F.when(F.col(known).isNotNull(), stays))
    count = F.coalesce(F.size(lines) - F.size(kept), F.lit(0))
    text = F.when(count > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text")
    return out.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.drop(dropped).columns], count.alias(dropped))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their site's boilerplate lines removed."""
    return drop_boilerplate(read_documents(spark, data_dir), dropped="dropped_lines")
