"""The key under which differently typed searches are the same."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def search_key(text: str) -> str:
    """``text`` in its case-folded compatibility form (NFKC), without white space.

    Folding case can undo the form, so it is taken before and after.
    """
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())
    return "".join(folded.split())


def with_search_key(rows: DataFrame, column: str, key: str = "search_key") -> DataFrame:
    """``rows`` with the :func:`search_key` of a text column, made in Arrow batches; null for null.

    Spark has no Unicode normalisation of its own. Call this on distinct texts.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [None if x is None else search_key(x) for x in batch.column(column).to_pylist()]
            yield batch.append_column(key, pa.array(keys, pa.string()))

    return rows.mapInArrow(add, StructType([*rows.schema.fields, StructField(key, StringType())]))
