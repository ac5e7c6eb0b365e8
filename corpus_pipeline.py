"""Turn a raw document table into packed training sequences.

``run`` applies the stages in order. Each stage's result is written as Parquet and
read again as the next one's documents, so a lost executor or a stopped run costs
one stage at most. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import free_name, read_benchmark, read_documents, read_labels
from searchkin.llm.decontamination import without_overlaps
from searchkin.llm.jaccard_join import similar_groups
from searchkin.llm.line_dedup import drop_boilerplate
from searchkin.llm.packing import pack_documents
from searchkin.llm.quality_classifier import accepted_documents
from searchkin.session import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return accepted_documents(docs, read_labels(spark, data_dir))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a large share of their site's pages have."""
    dropped = free_name(docs, "_dropped")
    out = drop_boilerplate(docs, dropped=dropped)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.drop(dropped)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts, the one with the smallest id."""
    copies = similar_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(cut_lineage(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_overlaps(docs, read_benchmark(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, as pieces of full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
