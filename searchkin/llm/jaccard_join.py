"""Near-duplicate texts: every pair whose word n-grams overlap enough, as connected groups.

The join is a sparse matrix product. Rows are distinct texts, columns are n-grams,
and the product's entries are overlap counts. Three facts keep it small without
losing a link:

* Equal n-gram sets are one row, so exact copies cost nothing.
* A text of ``n`` n-grams can only reach the threshold with texts that share one of
  its first ``n - required + 1`` in a fixed global order. Only these columns enter.
  N-grams that many texts share come last in the order.
* A pair whose count, plus all that lies outside those columns, stays below the
  bound given by both sizes is dropped before the full sets are compared. So is one
  whose outlines of 4096 bits show that too many n-grams differ.

The first products link each group only with the leading text that it shares most
columns with, which joins large groups of near copies at linear cost. The last covers
all pairs that are not connected yet.

Null and blank texts have no n-grams and link with nothing. Equal ``doc_id`` values
count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchkin.llm.components import connected_components
from searchkin.llm.corpus import read_documents
from searchkin.llm.textarrays import WordHasher, mix, slices
from searchkin.session import cut_lineage

WORDS = 5
PERCENT = 80
#: How many of the most frequent n-grams the global order puts last. It bounds a table sent to all tasks and changes only the cost.
FREQUENT = 1 << 17
#: Up to how many compared texts their ids go to all tasks, so that no other text is shuffled. It changes only the cost.
SENT_IDS = 1 << 21
_COUNTED = 1 << 22
#: Bits of an outline, as a power of two.
_OUTLINE = 12
_PLACES = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _hasher() -> WordHasher:
    return WordHasher()


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for _, part in slices(texts):
        hashes, at = _hasher().words(part)
        grams = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(min(words, len(hashes))):
            grams[: len(hashes) - k] += hashes[k:] * _PLACES[k]
        grams = mix(grams)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            else:
                yield mix(np.array([np.sum(hashes[a:b] * _PLACES[: b - a])], dtype=np.uint64) + np.uint64(b - a)) if b > a else grams[:0]


def in_small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, which bounds the n-grams that a task holds."""
    for batch in batches:
        for at, part in slices(batch.column("text"), most_bytes):
            yield batch.slice(at, len(part))


def found_often(grams: np.ndarray, least: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur ``least`` times or more, in order, and their counts. Sorts ``grams`` in place."""
    grams.sort()
    often = np.unique(grams[least - 1 :][grams[least - 1 :] == grams[: max(len(grams) - least + 1, 0)]])
    return often, np.searchsorted(grams, often, side="right") - np.searchsorted(grams, often)


def _key(grams: np.ndarray) -> int:
    """A 64-bit key of a set."""
    return int(mix(np.array([np.sum(mix(grams)) + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def describe_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document its set's size and key; besides, n-grams found often by one task, with ``found`` their count."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, seen = [], 0, set()

        def often() -> pa.RecordBatch:
            together = np.concatenate([*held, np.zeros(0, np.uint64)])
            held.clear()
            grams, counts = found_often(together)
            none = pa.nulls(len(grams), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, pa.array(grams.view(np.int64)), pa.array(counts)], names=["doc_id", "n_shingles", "key", "found"])

        for batch in in_small_batches(batches):
            sizes, keys = [], []
            for grams in shingle_sets(batch.column("text"), words):
                sizes.append(len(grams))
                keys.append(_key(grams))
                if keys[-1] not in seen:
                    seen.add(keys[-1])
                    held.append(grams)
                    n_held += len(grams)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(sizes), pa.int64())], names=["doc_id", "n_shingles", "key", "found"])
            if n_held > _COUNTED:
                yield often()
                n_held, seen = 0, set()
        yield often()

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, key long, found long")


def frequent_shingles(described: DataFrame) -> np.ndarray:
    """The most frequent n-grams, rarest first."""
    found = described.filter("found is not null").groupBy("key").agg(F.sum("found").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT)
    return np.array([r.key for r in found.collect()], dtype=np.int64).view(np.uint64)[::-1]


def leading_columns(docs: DataFrame, frequent: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The first n-grams of each distinct text in the global order: ``gram, key, size, place``."""
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(frequent))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = sent.value
        by_value = np.argsort(often)
        sorted_often = often[by_value]
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[often >> np.uint64(44)] = True
        seen = set()
        for batch in in_small_batches(batches):
            grams, keys, sizes = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                key, n = _key(found), len(found)
                if not n or key in seen:
                    continue
                seen.add(key)
                take = n - -(-percent * n // 100) + 1
                last = np.flatnonzero(np.take(maybe, found >> np.uint64(44)))
                if len(last):
                    at = np.minimum(np.searchsorted(sorted_often, found[last]), len(often) - 1)
                    hit = sorted_often[at] == found[last]
                    last, rank = last[hit], by_value[at[hit]]
                    found = np.concatenate([np.delete(found, last), found[last][np.argsort(rank)]])
                grams.append(found[:take])
                keys.append(key)
                sizes.append(n)
            if grams:
                each = list(map(len, grams))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), each)), pa.array(np.repeat(np.array(sizes, np.int32), each)), pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in each]))], names=["gram", "key", "size", "place"])

    return docs.select("text").mapInArrow(columns, "gram long, key long, size int, place int")


def _may_reach(percent: int) -> str:
    """Whether ``shared`` columns and all that lies outside them can reach the threshold for sizes ``m`` and ``n``."""
    outside = f"greatest(ceil({percent} * m / 100), ceil({percent} * n / 100)) - 1"
    return f"{100 + percent} * (shared + {outside}) >= {percent} * (m + n)"


def _leaves_enough(place: str, size: str, other: str, percent: int) -> str:
    """Whether a text's n-grams from ``place`` on suffice to reach the threshold with a text of size ``other``."""
    return f"{100 + percent} * ({size} - {place}) >= {percent} * ({size} + {other})"


def _compared_texts(docs: DataFrame, described: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, text`` of one document for each set key in the pairs ``a, b``."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    chosen = cut_lineage(described.filter("found is null").groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(keys, "key", "left_semi"))
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("key", "text")


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs ``a, b`` with the ``column`` of both sets as ``x`` and ``y``."""
    left = pairs.select("a", "b").join(sets.select(F.col("key").alias("a"), F.col(column).alias("x")), "a")
    return left.join(sets.select(F.col("key").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y")


def outline(grams: np.ndarray) -> np.ndarray:
    """For each of 4096 ranges of hashes, whether an odd number of n-grams lies in it, as bytes.

    A bit in which two outlines differ stands for at least one n-gram that only one of both sets has.
    """
    return np.packbits(np.bincount((grams >> np.uint64(64 - _OUTLINE)).astype(np.int64), minlength=1 << _OUTLINE) & 1)


def alike_in_outline(docs: DataFrame, described: DataFrame, pairs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` of set keys without those whose outlines rule the threshold out."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.int64(len(x)).tobytes() + outline(x).tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary())], names=["key", "outline"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both, differ = int(x[0] + y[0]), int(np.bitwise_count(x[1:] ^ y[1:]).sum())
                keep.append((100 + percent) * (both - differ) >= 2 * percent * both)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = cut_lineage(_compared_texts(docs, described, pairs).mapInArrow(outlines, "key long, outline binary"))
    return _with_both(pairs, found, "outline").mapInArrow(compare, "a long, b long")


def verified(docs: DataFrame, described: DataFrame, pairs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Those pairs ``a, b`` of set keys whose full sets reach the threshold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            found = list(shingle_sets(batch.column("text"), words))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), grams], names=["key", "grams"])

    grams = cut_lineage(_compared_texts(docs, described, pairs).mapInArrow(sets, "key long, grams array<long>"))
    # Spark counts row by row, so that no batch of many pairs' full sets has to fit in memory.
    counted = _with_both(pairs, grams, "grams").select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("shared"), (F.size("x").cast("long") + F.size("y")).alias("both"))
    return counted.filter(f"{100 + percent} * shared >= {percent} * both").select("a", "b")


def _labelled(columns: DataFrame, groups: DataFrame) -> DataFrame:
    known = groups.select(F.col("node").alias("key"), F.col("component").alias("known"))
    return columns.join(known, "key", "left").select("gram", "key", "size", "place", "centre", F.coalesce("known", "key").alias("component"))


def _nearest_leads(columns: DataFrame, tried: DataFrame, percent: int) -> DataFrame:
    """For each component, the pair that shares most columns among those with a column's leading text.

    A column's texts are taken in bands of similar size. A band is led by its most
    central text, the one whose columns hold most texts: of many copies with changes of
    their own, that is the unchanged one. The leading text of the next smaller band counts too.
    """
    banded = columns.withColumn("band", F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent))))
    by_size, text = Window.partitionBy("gram").orderBy("band"), F.struct("centre", "key", "component", "size")
    leads = F.array(F.max(text).over(by_size.rangeBetween(0, 0)), F.max(text).over(by_size.rangeBetween(-1, -1)))
    pairs = banded.withColumn("leads", leads).withColumn("lead", F.explode("leads"))
    pairs = pairs.filter(f"component <> lead.component and 100 * least(size, lead.size) >= {percent} * greatest(size, lead.size)")
    pairs = pairs.select("component", F.least("key", "lead.key").alias("a"), F.greatest("key", "lead.key").alias("b"), F.col("size").alias("m"), F.col("lead.size").alias("n"))
    shared = pairs.groupBy("component", "a", "b").agg(F.count("*").alias("shared"), F.max("m").alias("m"), F.max("n").alias("n")).filter(_may_reach(percent))
    best = shared.join(tried, ["a", "b"], "left_anti").groupBy("component").agg(F.max(F.struct("shared", "a", "b")).alias("best"))
    return best.select("best.a", "best.b").distinct()


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest connected document) and ``n_links``.

    ``n_links`` counts the links between distinct texts that were compared, not all of a group's pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = cut_lineage(describe_sets(docs, words))
    # Dealt out by n-gram first, so that one shuffle serves the distinct and the counts.
    columns = leading_columns(docs, frequent_shingles(described), words, percent).repartition("gram").distinct()
    in_column = Window.partitionBy("gram")
    columns = columns.withColumn("texts", F.count("*").over(in_column)).filter("texts > 1")
    columns = cut_lineage(columns.withColumn("centre", F.sum("texts").over(Window.partitionBy("key"))).drop("texts").withColumn("component", F.col("key")))
    links, tried = None, docs.sparkSession.createDataFrame([], "a long, b long")
    while True:
        pairs = cut_lineage(_nearest_leads(columns, tried, percent))
        tried = tried.union(pairs)
        near = cut_lineage(verified(docs, described, pairs, words, percent))
        links = near if links is None else cut_lineage(links.union(near))
        if near.isEmpty():
            break
        columns = cut_lineage(_labelled(columns, connected_components(links)))

    # Two texts that reach the threshold share a column so early that enough of both follows it.
    early = columns.withColumn("least", F.min("size").over(in_column)).filter(_leaves_enough("place", "size", "least", percent)).drop("least")
    apart = cut_lineage(early.withColumn("low", F.min("component").over(in_column)).withColumn("high", F.max("component").over(in_column)).filter("low < high").drop("low", "high"))
    x, y = apart.alias("x"), apart.alias("y")
    fits = f"x.gram = y.gram and x.key < y.key and x.component <> y.component and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    fits += f" and {_leaves_enough('x.place', 'x.size', 'y.size', percent)} and {_leaves_enough('y.place', 'y.size', 'x.size', percent)}"
    more = x.join(y, F.expr(fits)).select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.size").alias("m"), F.col("y.size").alias("n"), (F.col("x.size") - F.col("x.place") - 1).alias("after_a"), (F.col("y.size") - F.col("y.place") - 1).alias("after_b"))
    more = more.groupBy("a", "b", "m", "n").agg(F.count("*").alias("shared"), F.min("after_a").alias("after_a"), F.min("after_b").alias("after_b"))
    more = cut_lineage(more.filter(f"{100 + percent} * (shared + least(after_a, after_b)) >= {percent} * (m + n)"))
    if not more.isEmpty():
        more = cut_lineage(alike_in_outline(docs, described, more, words, percent))
        links = cut_lineage(links.union(verified(docs, described, more, words, percent)))
    groups = connected_components(links)

    ends = links.select(F.col("a").alias("key")).union(links.select("b")).groupBy("key").agg(F.count("*").alias("n_links"))
    texts = described.filter("found is null")
    by_key = texts.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    by_key = by_key.join(groups.withColumnRenamed("node", "key"), "key", "left").join(ends, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = by_key.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_key = by_key.join(lowest, "component").select("key", "component_id", "n_links")
    return texts.join(by_key, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of near-duplicate texts that each belongs to."""
    return similar_groups(read_documents(spark, data_dir))
