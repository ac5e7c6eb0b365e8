"""Words and tokens of whole Arrow text columns as numpy arrays.

The helpers work on the UTF-8 bytes of many texts at once, so the cost per word
is a few vector operations instead of a Python object. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b" \t\n\v\f\r"

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def packed(x: np.ndarray) -> bytes:
    """The bytes of ``x``, first bytes first, so that the empty high ones of small numbers compress well."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`packed` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def slices(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of about ``most_bytes`` of text, each with its first row; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a line feed after each, and where each text starts (with the total end)."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    _, offsets, data = ended.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def byte_values(fold_case: bool) -> np.ndarray:
    """A 64-bit number for each byte value, the same for A-Z as for a-z if ``fold_case``."""
    out = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        out[65:91] = out[97:123]
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans that begin at ``starts`` and end where the next begins; the last ends with the data."""
    out = np.zeros(len(starts), dtype=np.uint64)
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        part = data[starts[at] : ends[to - 1]]
        if len(part) <= _BLOCK:
            begin = starts[at:to] - starts[at]
            terms = np.take(values, part)
            terms *= _POWERS[: len(part)]
            out[at:to] = np.add.reduceat(terms, begin) * np.take(_INVERSES, begin)
        else:  # one long span
            sums = [np.sum(np.take(values, x) * _POWERS[: len(x)]) for x in np.split(part, range(_BLOCK, len(part), _BLOCK))]
            out[at] = np.bitwise_xor.reduce(mix(np.array(sums, dtype=np.uint64) + np.arange(len(sums), dtype=np.uint64)))
        at = to
    return mix(out)


class WordHasher:
    """64-bit hashes of the words of texts, A-Z taken as a-z."""

    def __init__(self, separators: bytes = SPACES) -> None:
        self._values = byte_values(fold_case=True)
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(separators)] = False

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and per text the index of its first word (with the total end)."""
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, part in slices(texts, 1 << 20):
            data, starts = joined_bytes(part)
            inside = np.take(self._in_word, data)
            edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            if inside[0]:
                edges = np.insert(edges, 0, 0)
            hashes.append(span_hashes(data, edges, self._values)[::2] if len(edges) else hashes[0])
            counts.append(np.diff(np.searchsorted(edges[::2], starts)))
        return np.concatenate(hashes), np.cumsum(np.concatenate(counts))
