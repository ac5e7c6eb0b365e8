"""Write a corpus as compressed token ids, in document order, and read it back.

A file set is a Parquet folder whose rows are blocks of about a million ids. Each
block holds whole documents, codes its ids with :mod:`searchkin.llm.range_coder`,
starts from nothing and carries a checksum, so any block can be read alone and a
damaged one is noticed. Spark's writers commit the files, which makes them safe
against lost executors and independent of the kind of storage.

Null texts count as empty and hold the end id alone. Documents without an id come
first. Repeated ids stay separate documents. An empty table gives an empty file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents
from searchkin.llm.range_coder import decode_ids, encode_ids
from searchkin.llm.tokenizer import encoder, vocabulary_path
from searchkin.session import new_work_dir

END_ID = 2
BLOCK_IDS = 1 << 20
BLOCKS = "part int, block int, n_ids long, vocabulary int, doc_ids binary, has_id binary, doc_tokens binary, ids binary, checksum long"


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write blocks in ascending ``doc_id`` order to the new folder ``path``."""
    vocabulary = vocabulary_path(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        part, made = TaskContext.get().partitionId(), 0
        held, held_ids, held_n, n = [], [], [], 0

        def block() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(held_ids)
            cells = [doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(), np.concatenate(held_n).astype("<i8").tobytes(), encode_ids(np.concatenate(held), encode.size)]
            return pa.RecordBatch.from_pylist([{"part": part, "block": made, "n_ids": n, "vocabulary": encode.size, "doc_ids": cells[0], "has_id": cells[1], "doc_tokens": cells[2], "ids": cells[3], "checksum": zlib.crc32(b"".join(cells))}], schema=schema)

        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in BLOCKS.split(", "))])
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                ids, at = encode.encode(rows.column("text"))
                held.append(np.insert(ids, at[1:], end_id))
                held_ids.append(rows.column("doc_id"))
                held_n.append(np.diff(at) + 1)
                n += len(held[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    held, held_ids, held_n, n, made = [], [], [], 0, made + 1
        if held:
            yield block()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, ``ids`` are unsigned 32-bit
    little-endian. A block that doesn't match its checksum stops the job.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(ahead), F.lit(0)).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("in_part")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("in_part") + F.col("before_part")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cells = [row[x] for x in ("doc_ids", "has_id", "doc_tokens", "ids")]
                if zlib.crc32(b"".join(cells)) != row["checksum"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']} in {path}")
                ids = decode_ids(row["ids"], row["vocabulary"]).astype("<u4")
                n = np.frombuffer(cells[2], "<i8")
                ends = np.append(0, np.cumsum(n))
                for i in range(0, len(n), 256):
                    to = slice(i, i + 256)
                    some = pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1][to], ends[1:][to])], pa.binary())
                    doc_ids = pa.array(np.frombuffer(cells[0], "<i8")[to], mask=~np.frombuffer(cells[1], bool)[to])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(row["start"] + ends[:-1][to]), pa.array(n[to]), some], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each one's ids begin, how many, and their checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
