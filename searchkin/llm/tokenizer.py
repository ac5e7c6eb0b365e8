"""Token ids of whole Arrow text columns, by a vocabulary file of the ``tokenizers`` library.

Byte-level vocabularies split a text into pieces before they merge bytes, and a
piece never crosses certain white space. The texts are cut there, every distinct
cut is encoded once and remembered, and the ids are put together again by
vector operations. The ids are those of encoding each text whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from searchkin.llm.textarrays import byte_values, joined_bytes, slices, span_hashes

VOCABULARY = "byte_bpe_50k.json"
_SLOTS = 1 << 21

_SPACE, _BREAK, _SOLID, _ASCII_SOLID, _LETTER = 1, 2, 4, 8, 16
#: A piece that the vocabulary's split pattern keeps whole: Latin letters after at most one space.
_WHOLE = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def _kinds() -> np.ndarray:
    """Per byte value: a space, another ASCII white space, or surely the start of something else."""
    out = np.full(256, _SOLID, dtype=np.uint8)
    out[:128] |= _ASCII_SOLID
    out[[0xC2, 0xE1, 0xE2, 0xE3]] = 0  # may begin white space outside ASCII
    out[0x80:0xC0] = 0
    out[[*range(65, 91), *range(97, 123)]] |= _LETTER
    out[9:14] = _BREAK
    out[32] = _SPACE
    return out


def _visible() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_KIND = _kinds()
_VISIBLE = _visible()


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(8)).astype(np.int64) & (_SLOTS - 1), (keys >> np.uint64(36)).astype(np.int64) & (_SLOTS - 1)


def cuts(data: np.ndarray) -> np.ndarray:
    """Flags at the positions where a text can be cut without changing its ids.

    These are a space before a solid character, the start of white space after an
    ASCII character, the character after a single line break, and the end of a
    run of ASCII letters.
    """
    if len(data) < 2:
        return np.zeros(len(data), dtype=bool)
    kind = np.take(_KIND, data)
    before, here = kind[:-1], kind[1:]
    white = (here & (_SPACE | _BREAK)) > 0
    out = np.zeros(len(data), dtype=bool)
    out[1:] = white & ((before & _ASCII_SOLID) > 0)
    out[1:] |= ((before & _LETTER) > 0) & ((here & (_LETTER | _ASCII_SOLID)) == _ASCII_SOLID)
    out[:-1] |= (before == _SPACE) & ((here & _SOLID) > 0)
    out[2:] |= ((here[1:] & _SOLID) > 0) & (before[1:] == _BREAK) & ((before[:-1] & _ASCII_SOLID) > 0)
    return out


class TextEncoder:
    """Encodes columns of texts; special tokens' strings in a text are ordinary text.

    Ids of pieces are remembered in a table keyed by 64-bit hashes of the pieces,
    each piece in one of two slots; when the table fills, it starts afresh.
    """

    _cuts = staticmethod(cuts)

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        self._values = byte_values(fold_case=False)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._merges = BPE(model["vocab"], [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]], cache_capacity=0)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._span = np.zeros(_SLOTS, np.int64)  # where a piece's ids begin, times 2^24, plus how many there are
        self._ids, self._used, self._pieces = np.zeros(1 << 20, np.int32), 0, 0

    def _merge(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        if _WHOLE.fullmatch(text):
            return [x.id for x in self._merges.tokenize(piece.decode("latin-1").translate(_VISIBLE))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> np.ndarray:
        """Encode pieces not met before; returns their spans."""
        found = list(map(self._merge, pieces))
        n = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(n.sum()))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        span = (self._used + np.cumsum(n) - n) << 24 | n
        self._used += len(ids)
        self._pieces += len(pieces)
        first, second = _slots(keys)
        slot = np.where(self._keys[first] == 0, first, second)
        self._keys[slot], self._span[slot] = keys, span
        return span

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (int32), and per text the index of its first id (with the total end)."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, part in slices(texts, 1 << 20):
            more, n = self._encode(part)
            ids.append(more)
            counts.append(n)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces > _SLOTS // 2:
            self._forget()
        data, starts = joined_bytes(texts)
        ends = starts[1:] - 1  # the added line feed is a piece of its own, dropped below
        cut = self._cuts(data)
        cut[starts[:-1]] = cut[ends] = True
        at = np.flatnonzero(cut)
        keys = span_hashes(data, at, self._values) | np.uint64(1)
        first, second = _slots(keys)
        slot = np.where(np.take(self._keys, first) == keys, first, second)
        span = np.take(self._span, slot)
        missed = np.flatnonzero(np.take(self._keys, slot) != keys)
        if len(missed):
            new, where, of = np.unique(keys[missed], return_index=True, return_inverse=True)
            begin = at[missed[where]]
            end = np.append(at, len(data))[missed[where] + 1]
            whole = data.tobytes()
            span[missed] = self._learn(new, [whole[a:b] for a, b in zip(begin.tolist(), end.tolist())])[of]
        begin, n = span >> 24, span & 0xFFFFFF
        n[np.searchsorted(at, ends)] = 0
        total = np.concatenate([[0], np.cumsum(n)])
        ids = np.take(self._ids, np.repeat(begin - total[:-1], n) + np.arange(total[-1]))
        return ids, np.diff(total[np.searchsorted(at, np.append(starts[:-1], len(data)))])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and vocabulary file."""
    return TextEncoder(path)
