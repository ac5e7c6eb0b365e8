"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchkin.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir`` with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
