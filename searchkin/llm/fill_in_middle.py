"""Rearrange texts for fill-in-the-middle training, cut at the ends of lines.

A learned index stands in for the list of all line ends of a text. Line ends lie nearly
on a straight line over their rank, so the index holds the ends of a few straight
segments and, for each line, the small number of characters by which the segment
misses it. A cut is predicted from its rank and set right by the stored residual. The
index doesn't depend on the cuts: written once, it serves any number of seeds.

A document's cuts and form come from a hash of the seed and its ``doc_id``, so they stay
the same wherever and however often it is processed. Null texts count as empty, and a
null ``doc_id`` is hashed as no digits. Empty texts and those that hold a marker stay
plain. Repeated documents are cut alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents
from searchkin.llm.textarrays import joined_bytes, slices

#: Segments miss no line end by more characters than this, so that a residual fits into a byte.
MOST_ERROR = 127
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

INDEXED = "doc_id long, text string, n long, ranks array<int>, offsets array<long>, residuals array<tinyint>"


def line_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters before each line and after the last, for all texts in order, and where each text's begin."""
    data, starts = joined_bytes(texts)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
    feeds = np.flatnonzero(data == 10)
    added = np.searchsorted(feeds, starts[1:] - 1)  # the line feed that follows each text
    blank = (np.diff(starts) == 1) | (np.take(data, np.maximum(starts[1:] - 2, 0)) == 10)
    ends = before[feeds + 1]
    ends[added] -= 1
    ends = np.delete(ends, added[blank])  # nothing stands after the last line feed
    first = np.append(0, added + 1) - np.append(0, np.cumsum(blank))
    n = np.diff(first)
    out = np.insert(ends, first[:-1], before[starts[:-1]])
    first = np.append(0, np.cumsum(n + 1))
    return out - np.repeat(before[starts[:-1]], n + 1), first


def fit_segments(offsets: np.ndarray, first: np.ndarray, most_error: int = MOST_ERROR) -> tuple[np.ndarray, np.ndarray]:
    """Where straight segments begin or end, and by how much they miss each offset.

    ``first`` says where each text's offsets begin (with the total end). A segment that
    misses an offset by more than ``most_error`` is halved until none does.
    """
    lo, hi = first[:-1], first[1:] - 1
    knots, residuals = [lo, hi], np.zeros(len(offsets), dtype=np.int64)
    lo, hi = lo[hi > lo], hi[hi > lo]
    while len(lo):
        n = hi - lo
        begin = np.cumsum(n) - n
        step = np.arange(n.sum()) - np.repeat(begin, n)
        at = np.repeat(lo, n) + step
        rise = np.repeat(offsets[hi] - offsets[lo], n)
        missed = offsets[at] - (np.repeat(offsets[lo], n) + rise * step // np.repeat(n, n))
        residuals[at] = missed
        wrong = np.maximum.reduceat(np.abs(missed), begin) > most_error
        middle = (lo[wrong] + hi[wrong]) // 2
        knots.append(middle)
        lo, hi = np.concatenate([lo[wrong], middle]), np.concatenate([middle, hi[wrong]])
    residuals[first[1:] - 1] = 0
    return np.unique(np.concatenate(knots)), residuals


def index_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents with the number of lines ``n`` and the learned index of their ends."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text"), 1 << 20):
                offsets, first = line_ends(texts)
                knots, residuals = fit_segments(offsets, first)
                cuts = pa.array(np.searchsorted(knots, first), pa.int32())
                ranks = knots - first[np.searchsorted(first, knots, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(texts)),
                        texts,
                        pa.array(np.diff(first) - 1),
                        pa.ListArray.from_arrays(cuts, pa.array(ranks, pa.int32())),
                        pa.ListArray.from_arrays(cuts, pa.array(offsets[knots])),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(residuals, pa.int8())),
                    ],
                    names=["doc_id", "text", "n", "ranks", "offsets", "residuals"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(index, INDEXED)


def _offset(rank: Column) -> Column:
    """Characters before the line of this rank: the segment's prediction, corrected by the residual."""
    k = F.size(F.filter("ranks", lambda x: x <= rank)) - 1
    start, begin = F.get("offsets", k), F.get("ranks", k)
    rise, run = F.get("offsets", k + 1) - start, F.get("ranks", k + 1) - begin
    return start + F.coalesce(F.floor(rise * (rank - begin) / run), F.lit(0)) + F.get("residuals", rank.cast("int"))


def _numbers(seed: int) -> list[Column]:
    """Four numbers of 32 bits from the hash of seed and document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(indexed: DataFrame, seed: int, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Each text of :func:`index_lines` as training text with its middle part last.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent`` begin with
    the suffix (``spm``), the others with the prefix (``psm``). Returns ``doc_id, n, form,
    prefix_chars, middle_chars, output``.
    """
    h = F.array(*_numbers(seed))
    ranks = indexed.withColumn("h", h).withColumn("one", F.col("h")[0] % (F.col("n") + 1)).withColumn("two", F.col("h")[1] % (F.col("n") + 1))
    cut = ranks.withColumn("from", _offset(F.least("one", "two"))).withColumn("to", _offset(F.greatest("one", "two")))
    marked = reduce(Column.__or__, [F.col("text").contains(x) for x in (PREFIX, SUFFIX, MIDDLE)])
    plain = (F.col("text") == "") | marked | (F.col("h")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    part = lambda a, n: F.substring("text", a.cast("int"), n.cast("int"))
    prefix = F.concat(F.lit(PREFIX), part(F.lit(1), F.col("from")))
    middle = F.concat(F.lit(MIDDLE), part(F.col("from") + 1, F.col("to") - F.col("from")))
    suffix = F.concat(F.lit(SUFFIX), part(F.col("to") + 1, F.lit(2**31 - 1)))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    chars = lambda x: F.when(F.col("form") != "plain", x).cast("long")
    return cut.withColumn("form", form).select("doc_id", "n", "form", chars(F.col("from")).alias("prefix_chars"), chars(F.col("to") - F.col("from")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    order = lambda *k: F.concat(*(F.get(parts, i) for i in k))
    return F.when(form == "plain", output).when(form == "psm", order(1, 3, 2)).otherwise(order(2, 3, 1))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with checksums of the output and of the text restored from it."""
    out = fill_in_middle(index_lines(read_documents(spark, data_dir)), seed=7)
    restored = original_text(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
