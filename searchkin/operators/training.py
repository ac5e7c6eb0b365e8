"""Learn keyword vectors from what users search together, spread over the cluster.

Keywords that stand near each other in users' lists, or near the same others, are
related. Co-occurrence makes a random walk over keywords; its slowest
directions are the vectors. They are found by subspace iteration: every keyword starts
at random, moves half-way to the mean of its contexts, and the whole cloud is then
spread out again so that its axes stay apart. After a few steps, keywords used alike lie
together, while groups that never meet stay where chance put them.

The lists stay as they are and are dealt out to shelves of about ``SHELF`` keywords. In a
step, each shelf gets the vectors of its own keywords once, and returns one sum for each.
So a step moves less than the lists hold; pairs of keywords are never rows of a table.

Neither the vocabulary nor the lists are ever in one place: the driver sees the 27
moments of the cloud. Steps tell words apart by 64-bit hashes, so long queries cost no more
than short ones; two words with the same hash, if there ever are any, share their vector. Sums over shelves are of whole numbers, which add up to the same in any
order, so a refit with the same seed gives the same vectors on any cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, axis
from searchkin.session import cut_lineage

WINDOW = 5
#: Longer lists are cut into sentences of about this many keywords.
SENTENCE = 1000
STEPS = 5
#: About how many listed keywords one task holds at once.
SHELF = 1 << 18
#: Parts of one that a moved coordinate is counted in.
UNIT = 1e9


def cut_long_lists(tokens: DataFrame, sentence: int = SENTENCE) -> DataFrame:
    """``owner, position, word`` with the ``part`` of the owner's list that each row falls in.

    Parts are equal stretches of positions, so one huge list is spread over many tasks.
    """
    span = F.max("position") - F.min("position") + 1
    long_lists = tokens.groupBy("owner").agg(F.count("*").alias("n"), F.min("position").alias("first"), span.alias("span")).filter(F.col("n") > sentence)
    part = F.floor((F.col("position") - F.col("first")) / F.col("span") * F.ceil(F.col("n") / sentence))
    return tokens.join(long_lists, "owner", "left").select("owner", F.coalesce(part, F.lit(0)).alias("part"), "position", "word")


def context_counts(tokens: DataFrame, window: int = WINDOW, sentence: int = SENTENCE) -> DataFrame:
    """``word, context, n``: how often two different words stand at most ``window`` places apart in a list."""
    order = Window.partitionBy("owner", "part").orderBy("position", "word")
    following = F.array(*[F.lead("word", i).over(order) for i in range(1, window + 1)])
    pairs = cut_long_lists(tokens, sentence).select("word", following.alias("contexts")).select("word", F.explode("contexts").alias("context"))
    pairs = pairs.filter("context <> word")
    once = pairs.groupBy(F.least("word", "context").alias("word"), F.greatest("word", "context").alias("context")).agg(F.count("*").alias("n"))
    return once.unionByName(once.select(F.col("context").alias("word"), F.col("word").alias("context"), "n"))


def shelved_lists(tokens: DataFrame, sentence: int = SENTENCE, shelf: int = SHELF) -> DataFrame:
    """One row per part of an owner's list: ``shelf``, ``list`` (a hash that orders them) and its ``words`` in order."""
    lists = cut_long_lists(tokens, sentence).groupBy("owner", "part").agg(F.sort_array(F.collect_list(F.struct("position", "word"))).alias("words"))
    lists = cut_lineage(lists.filter(F.size("words") > 1).select(F.xxhash64("owner", "part").alias("list"), F.col("words.word").alias("words")))
    shelves = lists.agg(F.ceil(F.sum(F.size("words")) / shelf)).first()[0] or 1
    return lists.select(F.pmod("list", F.lit(int(shelves))).cast("int").alias("shelf"), "list", "words")


def _neighbour_sums(lists: pa.Table, window: int, known: np.ndarray | None = None, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The words of a shelf, sorted, and for each the sum of ``values`` over all its contexts (without: how many it has)."""
    lists = lists.sort_by("list")
    sizes = lists["words"].combine_chunks().value_lengths().to_numpy()
    each = np.repeat(np.arange(len(sizes)), sizes)
    words, at = np.unique(lists["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    here = np.ones((len(at), 1)) if known is None else values[np.minimum(np.searchsorted(known, words), len(known) - 1)][at]
    sums = np.zeros_like(here)
    for k in range(1, window + 1):
        pair = ((each[k:] == each[:-k]) & (at[k:] != at[:-k]))[:, None]
        sums[:-k] += here[k:] * pair
        sums[k:] += here[:-k] * pair
    return words, np.column_stack([np.bincount(at, sums[:, i], len(words)) for i in range(sums.shape[1])])


def _random_axis(i: int, seed: int) -> Column:
    """Between -1 and 1, from the word's hash and the seed alone."""
    return F.xxhash64("word", F.lit(seed), F.lit(i)) / F.lit(2.0**63)


def _spread(cloud: DataFrame, dim: int) -> list[Column]:
    """The axes of the cloud moved and turned so that they have mean 0 and are uncorrelated with variance 1.

    Words count by how often they were met.
    """
    x = [axis("vector", i) for i in range(dim)]
    products = [x[i] * x[j] for i in range(dim) for j in range(i + 1)]
    sums = []
    for m in [*x, *products]:
        met = F.col("degree") * m
        sums += [F.sum(F.floor(met)), F.sum(F.floor((met - F.floor(met)) * UNIT + 0.5))]
    total, *sums = cloud.agg(F.sum("degree"), *sums).first()
    sums = [whole + rest / UNIT for whole, rest in zip(sums[::2], sums[1::2])]
    mean = np.array(sums[:dim]) / total
    square = np.zeros((dim, dim))
    square[np.tril_indices(dim)] = np.array(sums[dim:]) / total
    square = square + np.tril(square, -1).T - np.outer(mean, mean)
    values, turns = np.linalg.eigh(square)
    # With fewer words than axes some directions are empty; they are left as small as they are.
    scale = np.where(values > 1e-9 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
    turn = (turns * scale) @ turns.T
    return [sum((F.lit(float(turn[i, j])) * (x[j] - F.lit(float(mean[j]))) for j in range(dim)), F.lit(0.0)) for i in range(dim)]


def fit_keyword_vectors(tokens: DataFrame, seed: int, dim: int = DIM, window: int = WINDOW, sentence: int = SENTENCE, steps: int = STEPS) -> DataFrame:
    """``word, vector`` for every distinct word of ``owner, position, word``, each vector of length 1.

    ``position`` orders an owner's words. A word that never stands near another keeps its
    random start. The result is a written table of float32 values.
    """
    words = tokens.select(F.col("word").alias("name"), F.xxhash64("word").alias("word")).distinct()
    lists = cut_lineage(shelved_lists(tokens.select("owner", "position", F.xxhash64("word").alias("word")), sentence))

    def degrees(lists: pa.Table) -> pa.Table:
        words, n = _neighbour_sums(lists, window)
        met = n[:, 0] > 0
        return pa.table([lists["shelf"][:1].take(pa.array(np.zeros(met.sum(), np.int64))), pa.array(words[met]), pa.array(n[met, 0].astype(np.int64))], names=["shelf", "word", "degree"])

    def pull(lists: pa.Table, places: pa.Table) -> pa.Table:
        if not len(places):  # lists of one repeated word
            return pa.table([pa.array([], pa.int64())] * (dim + 1), names=["word", *axes])
        places = places.sort_by("word")
        known, at = places["word"].to_numpy(), places["at"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        words, sums = _neighbour_sums(lists, window, known, at)
        mine = np.isin(words, known)
        moved = np.rint(sums[mine] / places["degree"].to_numpy()[:, None] * UNIT).astype(np.int64)
        return pa.table([pa.array(words[mine]), *map(pa.array, moved.T)], names=["word", *axes])

    axes = [f"m{i}" for i in range(dim)]
    start = F.array(*[_random_axis(i, seed) for i in range(dim)])
    met = lists.groupBy("shelf").applyInArrow(degrees, "shelf int, word long, degree long")
    cloud = cut_lineage(met.groupBy("word").agg(F.sum("degree").alias("degree"), F.collect_list("shelf").alias("shelves")).withColumn("vector", start))
    for _ in range(0 if cloud.isEmpty() else steps):
        places = cloud.select(F.explode("shelves").alias("shelf"), "word", "degree", F.col("vector").alias("at"))
        moved = lists.groupBy("shelf").cogroup(places.groupBy("shelf")).applyInArrow(pull, f"word long, {', '.join(f'{m} long' for m in axes)}")
        moved = moved.groupBy("word").agg(F.array(*[F.sum(m) / UNIT for m in axes]).alias("mean"))
        halfway = F.array(*[(axis("vector", i) + axis("mean", i)) / 2 for i in range(dim)])
        cloud = cut_lineage(cloud.join(moved, "word").select("word", "degree", "shelves", halfway.alias("vector")))
        cloud = cloud.select("word", "degree", "shelves", F.array(*_spread(cloud, dim)).alias("vector"))
    words = words.join(cloud.select("word", F.col("vector").alias("found")), "word", "left")
    found = F.when(F.exists("found", lambda x: x != 0), F.col("found")).otherwise(start)
    words = words.select("name", found.alias("vector"))
    length = F.sqrt(sum((axis("vector", i) * axis("vector", i) for i in range(dim)), F.lit(0.0)))
    return cut_lineage(words.select(F.col("name").alias("word"), F.array(*[(axis("vector", i) / length).cast("float").cast("double") for i in range(dim)]).alias("vector")))
