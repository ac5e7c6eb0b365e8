"""Align the tokens of two tokenizers, and find which tokens stand for each other.

Both tokenizers cut the same bytes. Merging the sorted ends of their tokens shows every
pair of tokens that overlap, and the places where both end cut a text into groups. The
merge is divided along its path: binary searches on diagonals find where each piece of
equal work begins, whatever the mix of both sides, and pieces are merged one by one. A
common end that falls between two pieces is stitched by the later one.

How often a pair of ids overlaps is counted over the whole corpus. Texts are worked on
in chunks of a few MB. Each chunk hands on its distinct pairs with their counts, and gets
the corpus counts back, so no task holds the pairs of all texts.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no
tokens. Strings of special tokens are ordinary text. Repeated documents are aligned and
counted each, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from searchkin.llm.corpus import read_documents
from searchkin.llm.textarrays import byte_values, packed, slices, unpacked
from searchkin.llm.tokenizer import TextEncoder, encoder, vocabulary_path
from searchkin.session import cut_lineage

PIECES = "piece_bpe_32k.model"
#: Token ends that one piece of a merge takes in.
WORK = 1 << 16
#: Text in one chunk. Its row holds about as many bytes.
CHUNK_BYTES = 2 << 20
SPACE = "▁"

CHUNK = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups array<string>, a array<int>, b array<int>, n array<int>, links binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class PieceEncoder(TextEncoder):
    """Encodes texts that begin with a space by a SentencePiece model that adds one.

    No piece of the model has a space after another character, so texts are cut before
    spaces. Where the tokens don't give a text back, it has the id -1 in it.
    """

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        self._pieces_bytes = [bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(self._model.id_to_piece(list(range(self.size))))]
        self.lengths = np.array([len(x) for x in self._pieces_bytes], dtype=np.int64)
        self._values = byte_values(fold_case=False)
        self._forget()

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data), dtype=bool)
        out[1:] = (data[1:] == 32) & (data[:-1] != 32)
        return out

    def _merge(self, piece: bytes) -> list[int]:
        # The model adds its space to no empty text.
        ids = self._model.encode(piece[1:].decode("utf-8", "replace")) if piece != b" " else [self._model.piece_to_id(SPACE)]
        return ids if b"".join(self._pieces_bytes[i] for i in ids) == piece else [-1]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and model file."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def _byte_lengths(path: str) -> np.ndarray:
    """Bytes of each token of a byte-level vocabulary, which writes one character for each."""
    known = Tokenizer.from_file(path)
    return np.array([len(known.id_to_token(i) or "") for i in range(known.get_vocab_size())], dtype=np.int64)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted ``a`` and ``b`` come before each piece of ``work`` merged values; ``a`` goes first on ties."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    lo, hi = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (lo < hi).any():
        middle = (lo + hi) // 2
        open_ones = lo < hi
        other = np.where(open_ones, diagonal - 1 - middle, 0)
        taken = open_ones & (a[np.where(open_ones, middle, 0)] <= b[other])
        lo, hi = np.where(taken, middle + 1, lo), np.where(open_ones & ~taken, middle, hi)
    return lo, diagonal - lo


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps of two tokenisations of the same bytes, given the ends of their tokens.

    Returns the token of ``b`` that holds the last byte of each of ``a``, the token of ``a``
    that holds the last byte of each of ``b``, and which of ``b`` end where one of ``a`` does.
    These give each overlap once, if the common ends are left out of the second list.
    """
    in_b, in_a, common = np.empty(len(a), np.int64), np.empty(len(b), np.int64), np.zeros(len(b), dtype=bool)
    from_a, from_b = merge_pieces(a, b, work)
    for i, i_end, j, j_end in zip(from_a, from_a[1:], from_b, from_b[1:]):
        mine, other = a[i:i_end], b[j:j_end]
        in_b[i:i_end] = j + np.searchsorted(other, mine)
        place = np.searchsorted(mine, other)
        in_a[j:j_end] = i + place
        met = place < len(mine)
        common[j:j_end][met] = mine[place[met]] == other[met]
        if i and j < j_end and a[i - 1] == b[j]:  # the piece before took the other half of this common end
            common[j], in_a[j] = True, i - 1
    return in_b, in_a, common


@lru_cache(maxsize=2)
def _numerals(size_a: int, size_b: int) -> pa.Array:
    """All ids as they stand in groups, with the signs that can follow: of A ``,`` and ``|``, of B ``,`` and ``;`` and nothing."""
    return pa.array([f"{i}{x}" for i in range(size_a) for x in ",|"] + [f"{i}{x}" for i in range(size_b) for x in (",", ";", "")], pa.large_string())


class AlignedTexts:
    """Some texts under both tokenizers, with all overlaps of their tokens."""

    def __init__(self, texts: pa.Array, first: str, second: str) -> None:
        a, b = encoder(first), piece_encoder(second)
        self.sizes = a.size, b.size
        spaced = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise(" ", texts, ""), "")
        (ids_a, at_a), (ids_b, at_b) = a.encode(spaced), b.encode(spaced)
        bytes_a, bytes_b = _byte_lengths(first)[ids_a], b.lengths[ids_b]
        total = lambda x, at: np.diff(np.append(0, np.cumsum(x))[at])
        same = (total(ids_b < 0, at_b) == 0) & (total(bytes_a, at_a) == total(bytes_b, at_b))
        self.n_a, self.n_b = np.diff(at_a) * same, np.diff(at_b) * same
        use_a, use_b = np.repeat(same, np.diff(at_a)), np.repeat(same, np.diff(at_b))
        self.a, self.b = ids_a[use_a], ids_b[use_b]
        self.in_b, self.in_a, self.common = overlaps(np.cumsum(bytes_a[use_a]), np.cumsum(bytes_b[use_b]))
        self.n_groups = total(self.common, np.append(0, np.cumsum(self.n_b)))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of ids that overlap, both ids in one number, and how often each does.

        Then the place in that list of every overlap: those at the end of each token of A,
        and the others, at ends of B alone.
        """
        rest, a = ~self.common, self.a.astype(np.int64) << 32
        found = np.append(a | self.b[self.in_b], a[self.in_a[rest]] | self.b[rest])
        pairs, place, n = np.unique(found, return_inverse=True, return_counts=True)
        return pairs, n, *np.split(place.astype(np.int32), [len(a)])

    def group_hashes(self) -> list[str]:
        """Hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        last_a, last_b = self.in_a[self.common], np.flatnonzero(self.common)
        closes = np.zeros(len(self.a), np.int64)
        closes[last_a] = 1
        place_a = np.arange(len(self.a)) + np.append(0, last_b + 1)[np.cumsum(closes) - closes]
        place_b = np.arange(len(self.b)) + last_a[np.cumsum(self.common) - self.common] + 1
        sign = self.common.astype(np.int64)
        sign[np.cumsum(self.n_b)[self.n_b > 0] - 1] = 2
        written = np.empty(len(self.a) + len(self.b), np.int64)
        written[place_a] = 2 * self.a.astype(np.int64) + closes
        written[place_b] = 2 * self.sizes[0] + 3 * self.b.astype(np.int64) + sign
        text = _numerals(*self.sizes).take(pa.array(written))
        if not len(text):
            return [""] * len(self.n_a)
        _, offsets, characters = text.buffers()
        at = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        characters = memoryview(characters)
        return [hashlib.sha256(characters[x:y]).hexdigest() if x < y else "" for x, y in zip(at, at[1:])]


def _place_type(n: int) -> type:
    """The smallest type for places in a list of ``n``."""
    return np.uint16 if n <= 1 << 16 else np.int32


def joined_links(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The :meth:`AlignedTexts.links` of several parts as one list of pairs, the most frequent first, with places in it."""
    pairs, place = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
    n = np.bincount(place, weights=np.concatenate([x[1] for x in parts]), minlength=len(pairs)).astype(np.int64)
    order = np.argsort(-n, kind="stable")  # small numbers compress well
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    ranks = np.split(rank[place], np.cumsum([len(x[0]) for x in parts])[:-1])
    return pairs[order], n[order], np.concatenate([r[x[k]] for k in (2, 3) for r, x in zip(ranks, parts)])


def align_chunks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """All texts aligned, a few MB of text to a row, with the chunk's distinct pairs of ids.

    ``links`` holds the place in that list of every overlap. The table is written, so that
    chunks keep their number.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text"), CHUNK_BYTES):
                counts, links = [], []
                for _, part in slices(texts, 1 << 20):
                    found = AlignedTexts(part, first, second)
                    counts.append((found.n_a, found.n_b, found.n_groups, found.group_hashes()))
                    links.append(found.links())
                pairs, n, places = joined_links(links)
                columns = [batch.column("doc_id").slice(row, len(texts)), *(np.concatenate(x) for x in zip(*counts))]
                columns += [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), n.astype(np.int32)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.concat_arrays([x]) if isinstance(x, pa.Array) else pa.array(x)) for x in columns]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([packed(places.astype(_place_type(len(pairs))))])], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "a", "b", "n", "links"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return cut_lineage(docs.mapInArrow(align, CHUNK).withColumn("chunk", F.monotonically_increasing_id()))


def _sum_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each text's row, from its chunk and the corpus counts of the chunk's pairs."""
    chunk = texts.to_pylist()[0]
    total, best = np.zeros((2, len(pairs)), np.int64)
    place = pairs["place"].to_numpy()
    total[place], best[place] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    links = unpacked(chunk["links"], _place_type(len(pairs)))
    n_a, n_b, n_groups = (np.array(chunk[x], np.int64) for x in ("n_a", "n_b", "n_groups"))
    ends = np.append(0, np.cumsum(np.append(n_a, n_b - n_groups)))

    def by_text(x: np.ndarray) -> np.ndarray:
        sums = np.diff(np.append(0, np.cumsum(x[links]))[ends])
        return sums[: len(n_a)] + sums[len(n_a) :]

    columns = [pa.array(chunk["doc_id"], pa.int64()), n_a, n_b, n_groups, n_a + n_b - n_groups, by_text(best), by_text(total), pa.array(chunk["groups"], pa.string())]
    return pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def count_pairs(chunks: DataFrame) -> DataFrame:
    """``a, b, total, best``: how often two ids overlap in the corpus, and whether no other ``a`` does so more often with this ``b``."""
    totals = chunks.select(F.explode(F.arrays_zip("a", "b", "n")).alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("total"))
    # A window holds one id of B, so at most as many rows as A has ids.
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of every ``text`` align between a byte-level vocabulary file and a SentencePiece model.

    ``n_links`` counts overlapping tokens, ``n_best`` those whose pair is the most frequent of
    its second id, and ``count_sum`` adds up the corpus counts of the pairs.
    """
    chunks = align_chunks(docs, first, second)
    pairs = chunks.select(F.col("chunk").alias("of"), F.posexplode(F.arrays_zip("a", "b")).alias("place", "pair")).select("of", "place", "pair.a", "pair.b")
    counted = pairs.join(count_pairs(chunks), ["a", "b"]).select("of", "place", "total", "best")
    return chunks.drop("a", "b", "n").groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(_sum_up, ALIGNED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with how their tokens align between the two vocabularies that ``TOKENIZER_DIR`` holds."""
    return align_tokenizers(read_documents(spark, data_dir), vocabulary_path(), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
