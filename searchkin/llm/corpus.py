"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
PAGES = "page_id long, url string, html string"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its text, language, source site and length."""
    return _read(spark, data_dir, "documents", DOCUMENTS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity marks of some documents."""
    return _read(spark, data_dir, "labels", LABELS)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages that must not occur in training data."""
    return _read(spark, data_dir, "benchmark", BENCHMARK)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages with their URLs."""
    return _read(spark, data_dir, "pages", PAGES)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
