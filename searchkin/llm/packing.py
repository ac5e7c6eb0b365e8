"""Pack tokenised documents into training sequences of a fixed length.

Packing is a cutting-stock problem: sequences are the stock, document pieces the
orders. Only the histogram of piece lengths matters, and it has a fixed number of
classes, so a small linear program on the driver plans the packing of any number
of documents:

1. Each text is encoded once and cut into pieces: full sequences and a rest.
2. Column generation solves the linear program over patterns (which classes share
   a sequence). A knapsack by dynamic programming finds the next pattern worth adding.
3. Pattern counts are rounded down; the few pieces left over are placed first-fit.
4. Pieces are ranked within their class, and a rank names the sequence.

Null texts count as empty: they hold the end id alone. Equal ``doc_id`` values stay
separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents
from searchkin.llm.textarrays import slices
from searchkin.llm.tokenizer import encoder, vocabulary_path
from searchkin.session import cut_lineage

SEQUENCE = 1024
END_ID = 0
#: Lengths are planned in steps of this many tokens.
GRAIN = 8
#: About how much text a task encodes at once, which bounds its memory.
ENCODED_BYTES = 2 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, part int, class int, place long"


def price_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with any number of each size."""
    by_size = np.full(capacity, -np.inf)  # of size 1, 2, ... capacity
    by_size[sizes - 1] = values
    back = np.zeros(capacity + 1)  # the best value of each room, the largest room first
    taken = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        gains = by_size[:room] + back[capacity - room + 1 :]
        k = int(gains.argmax())
        keep = back[capacity - room + 1]
        taken[room] = k + 1 if gains[k] > keep + 1e-12 else 0
        back[capacity - room] = max(gains[k], keep)
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room]:
            counts[np.searchsorted(sizes, taken[room])] += 1
        room -= max(int(taken[room]), 1)
    return float(back[0]), counts


def solve_patterns(sizes: np.ndarray, wanted: np.ndarray, capacity: int, gap: float = 3e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: pieces of each size) and how often to use each, within ``gap`` of the least stock."""
    n = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ wanted
    least = 0.0
    for _ in range(50 * n + 100):
        duals = inverse.sum(axis=0)
        value, column = price_pattern(duals, sizes, capacity)
        least = max(least, use.sum() / value)
        if use.sum() <= (1 + gap) * least:
            break
        step = inverse @ column
        ratios = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratios))
        use = np.maximum(use - ratios[out] * step, 0)
        use[out] = ratios[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[out] = column
    return patterns, use


def first_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns for the pieces that rounding left over, longest first."""
    bins, room = [], np.zeros(0, dtype=np.int64)
    for k in np.argsort(-sizes):
        for _ in range(int(left[k])):
            fits = np.flatnonzero(room >= sizes[k])
            if not len(fits):
                bins.append(np.zeros(len(sizes)))
                room = np.append(room, capacity)
                fits = [len(room) - 1]
            bins[fits[0]][k] += 1
            room[fits[0]] -= sizes[k]
    return np.array(bins).reshape(len(bins), len(sizes))


class PackingPlan:
    """For each length class, which sequence the piece of a given rank belongs to."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        sizes = np.array(sorted(histogram), dtype=np.int64)
        wanted = np.array([histogram[int(s)] for s in sizes], dtype=np.int64)
        self.sequences = 0
        self.slots: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        if not len(sizes):
            return
        patterns, use = solve_patterns(sizes, wanted.astype(float), capacity)
        copies = np.floor(use + 1e-9).astype(np.int64)
        left = np.maximum(wanted - (copies @ patterns).astype(np.int64), 0)
        rest = first_fit(sizes, left, capacity)
        patterns = np.concatenate([patterns, rest]).astype(np.int64)
        copies = np.concatenate([copies, np.ones(len(rest), np.int64)])
        begins = np.cumsum(copies) - copies
        self.sequences = int(copies.sum())
        for k, size in enumerate(sizes.tolist()):
            rows = np.flatnonzero(patterns[:, k] * copies)
            each = patterns[rows, k]
            held = each * copies[rows]
            self.slots[size] = (np.cumsum(held) - held, begins[rows], each)

    def sequence_of(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(classes), dtype=np.int64)
        for size in np.unique(classes).tolist():
            mine = classes == size
            first, begin, each = self.slots[size]
            row = np.searchsorted(first, ranks[mine], side="right") - 1
            out[mine] = begin[row] + (ranks[mine] - first[row]) // each[row]
        return out


def cut_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end_id: int = END_ID, grain: int = GRAIN) -> DataFrame:
    """Encode ``doc_id, text`` once and cut each document into full sequences and a rest.

    ``ids`` holds unsigned 32-bit little-endian ids. ``part``, ``class`` and ``place``
    say which task made the piece, its length class and its place among that
    task's pieces of the class.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part = TaskContext.get().partitionId()
        seen = np.zeros(sequence // grain + 2, dtype=np.int64)
        for batch in batches:
            for row, texts in slices(batch.column("text"), ENCODED_BYTES):
                ids, at = encode(texts)
                tokens = np.diff(at) + 1
                full = np.insert(ids, at[1:], end_id).astype("<u4")
                first = np.cumsum(tokens) - tokens
                n = -(-tokens // sequence)
                doc = np.repeat(np.arange(len(tokens)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * sequence
                length = np.minimum(sequence, tokens[doc] - start)
                kind = -(-length // grain)
                order = np.argsort(kind, kind="stable")
                counts = np.bincount(kind, minlength=len(seen))
                place = np.empty(len(kind), dtype=np.int64)
                place[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
                place += seen[kind]
                seen += counts
                ends = np.append(0, np.cumsum(length * 4)).astype(np.int64)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(full)])
                for i in range(0, len(doc), 4096):
                    to = slice(i, i + 4096)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(row, len(texts)).take(pa.array(doc[to])), pa.array(start[to]), pa.array(length[to]), raw[to].cast(pa.binary()), pa.array(tokens[doc[to]]), pa.array(np.full(len(doc[to]), part, np.int32)), pa.array(kind[to].astype(np.int32)), pa.array(place[to])],
                        names=["doc_id", "start", "length", "ids", "doc_tokens", "part", "class", "place"],
                    )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, PIECES)


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Give each piece of :func:`cut_documents` its ``sequence_id`` and ``offset``; other columns pass through.

    ``pieces`` is read twice, so hand over a written table.
    """
    made = pieces.groupBy("part", "class").agg(F.count("*").alias("made"))
    made = cut_lineage(made.withColumn("before", F.sum("made").over(Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))))
    histogram = {r["class"]: r["n"] for r in made.groupBy("class").agg(F.sum("made").alias("n")).collect()}
    plan = PackingPlan(histogram, sequence // grain)

    @F.arrow_udf("long")
    def sequence_of(kind: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.array(plan.sequence_of(kind.to_numpy(), rank.to_numpy()))

    ranked = pieces.join(made.select("part", "class", F.coalesce("before", F.lit(0)).alias("before")), ["part", "class"])
    ranked = ranked.withColumn("rank", F.col("place") + F.col("before")).drop("before", "place", "part")
    # Only these two numbers go to Python. Batches with the token ids would take many times the memory.
    placed = ranked.withColumn("sequence_id", sequence_of("class", "rank"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    offset = F.coalesce(F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).drop("class", "rank")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids."""
    return pack_pieces(cut_lineage(cut_documents(docs, vocabulary_path(vocabulary))))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_documents(read_documents(spark, data_dir), vocabulary_path())
    return pack_pieces(cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
