"""Score texts for quality with learned subword embeddings.

Words, pairs of equal neighbours and character n-grams are hashed to vectors. A
document is the mean of its vectors, and a softmax layer turns the mean into a
score. Vectors and layer are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled documents with their whole texts.

After training, each vector matters only through its product with the output layer,
one number. Scoring is then one pass over the characters.

Null and empty texts have no features and get the score of the output layer's bias.
Labels without a document, and null labels, are ignored. With labels of one kind or
none, every document gets the share of good labels, or 0.5. Repeated documents are
scored each, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from searchkin.llm.corpus import free_name, read_documents, read_labels
from searchkin.llm.textarrays import byte_values, joined_bytes, slices, span_hashes

BUCKETS = 1 << 14
DIMENSIONS = 8
#: Most labelled documents of each kind that training reads.
SAMPLE = 2500
ACCEPTED = 0.7
_GRAMS = (2, 3, 4)
_EQUAL = 0  # the bucket of a word that repeats the one before it


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of all features in runs of texts: the first text's row, buckets, and each one's text within the run."""
    values = byte_values(fold_case=False)
    for row, part in slices(texts, 1 << 19):
        data, starts = joined_bytes(part)
        spaces = (data <= 32).astype(np.int8)
        edges = np.flatnonzero(np.diff(spaces, prepend=1) != 0)
        found, places = [], []
        if len(edges):
            words = span_hashes(data, edges, values)[::2]
            begin = edges[::2]
            found.append((words >> np.uint64(50)).astype(np.int32))
            places.append(begin)
            again = np.flatnonzero(words[1:] == words[:-1]) + 1
            found.append(np.full(len(again), _EQUAL, np.int32))
            places.append(begin[again])
        signs = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(data == 10)
        text_of_line = np.searchsorted(starts, ends, side="right") - 1
        breaks = np.flatnonzero(signs == 10)
        last = np.append(np.flatnonzero(np.diff(text_of_line)), len(breaks) - 1)
        sign_ends = breaks[last] + 1  # where each text ends, its added line feed included
        of_sign = np.repeat(np.arange(len(part)), np.diff(sign_ends, prepend=0)).astype(np.int32)
        of = [(np.searchsorted(starts, x, side="right") - 1).astype(np.int32) for x in places]
        rolled = signs.astype(np.uint32)
        for n in range(2, max(_GRAMS) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + signs[n - 1 :]
            if n in _GRAMS:
                inside = of_sign[: len(rolled)] == of_sign[n - 1 :]
                grams = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)).astype(np.int32)
                found.append(grams[inside])
                of.append(of_sign[: len(rolled)][inside])
        yield row, np.concatenate(found) if found else np.zeros(0, np.int32), np.concatenate(of) if of else np.zeros(0, np.int32)


@dataclass
class QualityModel:
    """One weight for each bucket, and the score of a text without features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, buckets, of in features(texts):
            n = int(of.max()) + 1 if len(of) else 0
            sums = np.bincount(of, weights=np.take(self.weights, buckets), minlength=n)
            out[row : row + n] = sums / np.maximum(np.bincount(of, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share_good: float, epochs: int = 12, batch: int = 64, rate: float = 0.3, seed: int = 5) -> QualityModel:
    """Fit vectors and output layer to documents given as distinct buckets and their shares.

    ``share_good`` is the share of good labels before sampling; the bias accounts for it.
    """
    share_good = min(max(share_good, 1e-3), 1 - 1e-3)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), float(np.log(share_good / (1 - share_good))) if len(labels) else 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = epochs * -(-len(bags) // batch), 0
    scale = 30.0  # means of many vectors are small
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            shares = np.zeros((len(chosen), BUCKETS), np.float32)
            for k, d in enumerate(chosen):
                shares[k, bags[d][0]] = bags[d][1] * scale
            mean = shares @ vectors
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            odds[np.arange(len(chosen)), labels[chosen]] -= 1
            odds /= len(chosen)
            now = rate * (1 - step / steps)
            back = odds @ layer.T
            layer -= now * (mean.T @ odds)
            bias -= now * odds.sum(axis=0)
            vectors -= now * (shares.T @ back)
            step += 1
    good = float(np.mean(labels))
    prior = np.log(share_good / (1 - share_good)) - np.log(good / (1 - good))
    return QualityModel((scale * vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0] + prior))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` documents of each label, chosen by a hash of their id."""
    labels = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    counts = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    by_hash = [labels.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = by_hash[0].union(by_hash[1])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row, buckets, of in features(part.column("text")):
                for k in range(int(of.max()) + 1 if len(of) else 0):
                    found, n = np.unique(buckets[of == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([part.column("quality").slice(row + k, 1), pa.array([found.astype(np.uint16).tobytes()]), pa.array([(n / max(n.sum(), 1)).astype(np.float32).tobytes()])], names=["quality", "buckets", "shares"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = sorted(texts.mapInArrow(bags, "quality int, buckets binary, shares binary").collect(), key=lambda r: (r.quality, bytes(r.buckets), bytes(r.shares)))
    found = [(np.frombuffer(r.buckets, np.uint16).astype(np.int64), np.frombuffer(r.shares, np.float32)) for r in rows]
    return train(found, np.array([r.quality for r in rows], dtype=np.int64), counts.get(1, 0) / max(sum(counts.values()), 1))


def score_documents(docs: DataFrame, model: QualityModel, score: str = "_score") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; higher means better. A column already called so is replaced."""
    docs = docs.drop(score)
    text, names = docs.columns.index("text"), [*docs.columns, score]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(batch.column(text)))], names=names)

    # Spark finds no column with a dot in its name here, so the columns go in by number.
    numbered = docs.toDF(*[str(k) for k in range(len(docs.columns))])
    return numbered.mapInArrow(scored, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def is_held_out() -> Column:
    """A quarter of the documents, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least :data:`ACCEPTED`, all columns as they are."""
    model = fit(docs, labels.filter(~is_held_out()))
    score = free_name(docs, "_score")
    return score_documents(docs, model, score).filter(F.col(score) >= ACCEPTED).drop(score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their quality score and the decision."""
    docs = read_documents(spark, data_dir)
    model = fit(docs, read_labels(spark, data_dir).filter(~is_held_out()))
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= ACCEPTED).cast("int").alias("predicted"))
