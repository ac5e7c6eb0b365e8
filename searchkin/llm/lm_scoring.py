"""Score texts by cross-entropy difference between two n-gram models.

A target model is counted on chosen texts and a background model on all. Both are
bigram models with the same vocabulary and the same smoothing, so their losses can be
compared word by word. Each text is scored by models without its own words; otherwise the
target's texts would look likelier only for having been counted. A document's score is its mean target loss minus its mean
background loss: the lower, the more it reads like the target.

Every distinct word and every distinct pair of the corpus has its own counts, told apart
by 63-bit hashes. The counts never meet in one place. Texts are worked on in chunks of a
few MB. Each chunk sends its distinct words and pairs to the range of hashes they fall in,
and gets back their counts in the whole corpus. A frequent word thus comes once from each
chunk, not once from each text, and the number of ranges grows with the corpus. Only ids
are joined to find the target texts, never the texts themselves; a chunk gets the answer
as one bit for each text.

Null and blank texts have no words and score 0. Without target texts, all scores are 0.
Repeated documents count and score each, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents, read_labels
from searchkin.llm.textarrays import WordHasher, mix, packed, slices, unpacked
from searchkin.session import cut_lineage, new_work_dir

#: How many observations the single-word model weighs against the pair counts.
SMOOTHING = 4.0
#: About so many words and pairs, as sent by all chunks, are added up at once.
RANGE = 1 << 20
#: Stands before the first word of each text. Words have even keys, pairs odd ones.
START = np.uint64(0)

#: Text in one chunk. Its row holds about as many bytes.
CHUNK_BYTES = 4 << 20
#: Readers hold all rows of a file at once.
CHUNKS_PER_FILE = 4
#: Texts whose flags share a number.
FLAGS = 63

CHUNK = "doc_id array<long>, length array<int>, words binary, places binary, n_words long, n_keys long"
COUNTS = "chunk long, range int, n binary, n_target binary, vocabulary long, target_words long"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


class Chunk:
    """The words of some texts, and the distinct keys of these words and their pairs."""

    def __init__(self, row: dict) -> None:
        self.doc_id, self.length = row["doc_id"], np.array(row["length"], dtype=np.int64)
        self.target = np.zeros(len(self.length), dtype=bool)
        for flag in row["flags"] or []:
            at = flag["at"] * FLAGS
            self.target[at : at + FLAGS] = [flag["bits"] >> k & 1 for k in range(min(FLAGS, len(self.length) - at))]
        words, at = unpacked(row["words"], np.uint64), unpacked(row["places"], np.int32)
        self.first = (np.cumsum(self.length) - self.length)[self.length > 0]
        hashes = words[at]
        pairs = mix(mix(self._before(hashes, START)) + hashes) | np.uint64(1)
        self.keys, place = np.unique(np.concatenate([[START], words, pairs]), return_inverse=True)
        #: Where the keys have each word, the one before it and the pair of both.
        self.word, self.pair = place[1 : len(words) + 1][at], place[len(words) + 1 :]
        self.before = self._before(self.word, place[0])

    def _before(self, x: np.ndarray, start: int) -> np.ndarray:
        out = np.roll(x, 1)
        out[self.first] = start
        return out

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in all texts of the chunk, and in its target texts."""
        count = lambda use, first: sum(np.bincount(x, minlength=len(self.keys)) for x in (self.word[use], self.pair[use], self.before[first]))
        wanted = np.repeat(self.target, self.length)
        return count(slice(None), self.first), count(wanted, self.first[wanted[self.first]])

    def _within_text(self, keys: np.ndarray) -> np.ndarray:
        """How often each text has each of its ``keys``."""
        of = np.repeat(np.arange(len(self.length)), self.length)
        _, place, n = np.unique(of * len(self.keys) + keys, return_inverse=True, return_counts=True)
        return n[place]

    def mean_losses(self, models: list[tuple[np.ndarray, int, np.ndarray]], vocabulary: int) -> list[np.ndarray]:
        """Each text's mean loss under each model: counts of the keys, their total, and which texts they include.

        A text that a model includes is taken out of its counts first.
        """
        word, pair = self._within_text(self.word), self._within_text(self.pair)
        before = self._before(word, 1)
        of, out = np.repeat(np.arange(len(self.length)), self.length), []
        for n, total, included in models:
            own = included[of]
            alone = (n[self.word] - own * word + 0.5) / ((total - included * self.length)[of] + 0.5 * vocabulary)
            losses = -np.log((n[self.pair] - own * pair + SMOOTHING * alone) / (n[self.before] - own * before + SMOOTHING))
            out.append(np.bincount(of, weights=losses, minlength=len(self.length)) / np.maximum(self.length, 1))
        return out


def split_into_chunks(docs: DataFrame) -> DataFrame:
    """All texts as numbered words, a few MB of text to a row. The table is written, so that chunks keep their number."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, part in slices(batch.column("text"), CHUNK_BYTES):
                hashes, starts = hasher.words(part)
                words, at = np.unique(hashes & ~np.uint64(1), return_inverse=True)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([x])) for x in (batch.column("doc_id").slice(row, len(part)), pa.array(np.diff(starts).astype(np.int32)))]
                rest = [packed(words), packed(at.astype(np.int32)), len(at), len(words) + len(at)]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([x]) for x in rest)], names=["doc_id", "length", "words", "places", "n_words", "n_keys"])

    path = new_work_dir(docs.sparkSession, "chunks")
    chunks = docs.select("doc_id", "text").mapInArrow(split, CHUNK).withColumn("chunk", F.monotonically_increasing_id())
    chunks.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(path)
    return docs.sparkSession.read.schema(chunks.schema).parquet(path)


def mark_targets(chunks: DataFrame, targets: DataFrame) -> DataFrame:
    """``chunks`` with ``flags``, one bit for each text, set for those whose ``doc_id`` is in ``targets``."""
    found = chunks.select("chunk", F.posexplode("doc_id").alias("place", "doc_id")).join(targets.select("doc_id"), "doc_id", "left_semi")
    bit = F.expr(f"shiftleft(1L, place % {FLAGS})")
    bits = found.groupBy("chunk", F.floor(F.col("place") / FLAGS).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    flags = cut_lineage(bits.groupBy("chunk").agg(F.collect_list(F.struct("at", "bits")).alias("flags")))
    return chunks.join(flags, "chunk", "left")


def count_keys(chunks: DataFrame, ranges: int) -> DataFrame:
    """For each chunk and range of keys, how often the chunk's keys occur in the corpus.

    ``vocabulary`` adds up to the number of distinct words, and ``target_words`` to that of
    all words in target texts.
    """
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk(row)
                n, n_target = chunk.counts()
                cuts = [0, *np.searchsorted(chunk.keys, edges), len(chunk.keys)]
                parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                columns = [pa.array([packed(x[part]) for _, part in parts]) for x in (chunk.keys, n, n_target)]
                yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]] * len(parts)), pa.array([k for k, _ in parts], pa.int32()), *columns], names=["chunk", "range", "keys", "n", "n_target"])

    def add(sent: pa.Table) -> pa.Table:
        keys = [unpacked(x.as_py(), np.uint64) for x in sent["keys"]]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        out, is_word = [], (distinct & np.uint64(1) == 0) & (distinct != START)
        once = np.zeros((2, len(keys)), dtype=np.int64)
        once[0, 0] = np.count_nonzero(is_word)
        for name in ("n", "n_target"):
            n = np.concatenate([unpacked(x.as_py(), np.int64) for x in sent[name]])
            total = np.bincount(place, weights=n).astype(np.int64)
            once[1, 0] = total[is_word].sum()
            out.append(pa.array([packed(x) for x in np.split(total[place], ends)]))
        return pa.table([sent["chunk"], sent["range"], *out, *once], names=["chunk", "range", "n", "n_target", "vocabulary", "target_words"])

    sent = chunks.select("chunk", "flags", "doc_id", "length", "words", "places").mapInArrow(send, "chunk long, range int, keys binary, n binary, n_target binary")
    return cut_lineage(sent.groupBy("range").applyInArrow(add, COUNTS))


def entropy_differences(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of all ``docs``; ``targets`` has the ``doc_id`` of the target texts."""
    chunks = split_into_chunks(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    n_words, n_keys = (x or 0 for x in chunks.agg(F.sum("n_words"), F.sum("n_keys")).first())
    chunks = mark_targets(chunks, targets)
    counts = count_keys(chunks, max(docs.sparkSession.sparkContext.defaultParallelism, n_keys // RANGE))
    vocabulary, n_target = (x or 0 for x in counts.agg(F.sum("vocabulary"), F.sum("target_words")).first())

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        chunk, counts = Chunk(texts.to_pylist()[0]), counts.sort_by("range")
        n, wanted = (np.concatenate([unpacked(x.as_py(), np.int64) for x in counts[name]]) for name in ("n", "n_target"))
        everything = np.ones(len(chunk.length), dtype=bool)
        usual, target = chunk.mean_losses([(n, n_words, everything), (wanted, n_target, chunk.target)], vocabulary)
        difference = target - usual if n_target else np.zeros(len(usual))
        return pa.table([pa.array(chunk.doc_id, pa.int64()), pa.array(chunk.length), pa.array(target), pa.array(usual), pa.array(difference)], names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    texts = chunks.select("chunk", "doc_id", "flags", "length", "words", "places").groupBy("chunk")
    counts = counts.select(F.col("chunk").alias("of"), "range", "n", "n_target").groupBy("of")
    return texts.cogroup(counts).applyInArrow(score, SCORES)


def likeness_to_good_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by how much more they read like those labelled good than like the whole corpus."""
    return entropy_differences(read_documents(spark, data_dir), read_labels(spark, data_dir).filter("quality = 1"))
