"""A range coder for token ids that mixes predictions of order 0, 1 and 2.

A block is laid out as many lanes that are coded side by side, so each step is a
handful of vector operations. All lanes teach one model:

* order 2: the id last seen after the same two ids,
* order 1: the id last seen after the same id,
* order 0: how often each id has occurred in the block.

The weight of each prediction is learned for every pair of confidences of the first
two. Coder and model start afresh with every block.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_LOW, _WORD = _U(30), _U(32)
_MIX_BITS, _ID_BITS = 12, 20
_IDS = 1 << _ID_BITS
_LEAST = 16  # of 4096, so that no choice starves
_ONE_MASK, _TWO_MASK = (1 << 16) - 1, (1 << 18) - 1


class _Model:
    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.one, self.two = np.zeros(_ONE_MASK + 1, np.int64), np.zeros(_TWO_MASK + 1, np.int64)
        self.choices = np.tile(np.array([4, 2, 4], np.int64), (16, 1))
        self.seen, self.recent = np.zeros(vocabulary, np.int64), []
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self) -> None:
        if self.step & (self.step - 1) == 0 or self.step % 64 == 0:
            self._count()
        self.at_one = self.last & _ONE_MASK
        self.at_two = (self.before * 40503 ^ self.last * 2654435761) >> 3 & _TWO_MASK
        self.first, self.second = self.one[self.at_one], self.two[self.at_two]
        self.context = (self.second & 3) * 4 + (self.first & 3)
        size = _LEAST + self.choices * ((1 << _MIX_BITS) - 3 * _LEAST) // self.choices.sum(axis=1, keepdims=True)
        size[:, 2] = (1 << _MIX_BITS) - size[:, 0] - size[:, 1]
        self.size, self.start = size.astype(_U).ravel(), (np.cumsum(size, axis=1) - size).astype(_U)

    def _count(self) -> None:
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=len(self.seen))
            self.recent = []
        size = 1 + self.seen * (_IDS - len(self.seen)) // max(int(self.seen.sum()), 1)
        self.id_size, self.id_start = size.astype(_U), (np.cumsum(size) - size).astype(_U)
        self.by_place = None

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        if self.by_place is None:
            self.by_place = np.repeat(np.arange(len(self.seen), dtype=np.int32), self.id_size.astype(np.int64))
        return self.by_place[np.minimum(places, len(self.by_place) - 1)].astype(np.int64)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        for table, at, held in ((self.one, self.at_one, self.first), (self.two, self.at_two, self.second)):
            sure = held & 3
            right = held >> 2 == ids
            table[at] = np.where(right, held + (sure < 3), np.where(sure > 0, held - 1, ids << 2))
        self.choices += np.bincount(self.context * 3 + choice, minlength=48).reshape(16, 3)
        self.recent.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1


def _lanes(n: int) -> int:
    return 1 << max(0, min(12, (n >> 8).bit_length() - 1))


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block: the number of ids, the lanes' lengths and their words."""
    n = len(ids)
    if not n:
        return np.zeros(1, "<u4").tobytes()
    lanes = _lanes(n)
    steps = -(-n // lanes)
    rows = np.zeros(steps * lanes, np.int64)
    rows[:n] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, room = np.zeros(lanes, _U), np.full(lanes, 1 << 61, _U)
    words, sent = np.zeros((steps + 2, lanes), _U), np.ones((steps + 2, lanes), bool)
    for t, now in enumerate(rows):
        model.predict()
        choice = np.where(model.second >> 2 == now, 0, np.where(model.first >> 2 == now, 1, 2))
        at = model.context * 3 + choice
        part = room >> _U(_MIX_BITS)
        low += part * model.start.ravel()[at]
        room = part * model.size[at]
        part = room >> _U(_ID_BITS)
        rare = choice == 2
        low += np.where(rare, part * model.id_start[now], _U(0))
        room = part * np.where(rare, model.id_size[now], _U(_IDS))
        small = room < _U(1 << 30)
        sent[t] = small
        words[t] = low >> _LOW
        low = np.where(small, (low & _U((1 << 30) - 1)) << _WORD, low)
        room = np.where(small, room << _WORD, room)
        model.learn(now, choice)
    words[steps], words[steps + 1] = low >> _LOW, (low & _U((1 << 30) - 1)) << _U(2)
    carry = np.zeros(lanes, _U)
    for t in range(steps + 1, -1, -1):
        total = words[t] + carry
        carry = np.where(sent[t], total >> _WORD, carry)
        words[t] = total
    stream = words.T[sent.T].astype("<u4")
    return np.array([n], "<u4").tobytes() + sent.sum(axis=0).astype("<u4").tobytes() + stream.tobytes()


def decode_ids(block: bytes, vocabulary: int) -> np.ndarray:
    """The ids of :func:`encode_ids`."""
    data = np.frombuffer(block, "<u4")
    n = int(data[0])
    if not n:
        return np.zeros(0, np.int64)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    length = data[1 : lanes + 1].astype(np.int64)
    stream = np.append(data[lanes + 1 :], np.zeros(2, "<u4")).astype(_U)
    at = np.cumsum(length) - length
    value = stream[at] << _LOW | stream[at + 1] >> _U(2)
    at += 1
    room = np.full(lanes, 1 << 61, _U)
    model = _Model(vocabulary, lanes)
    rows = np.zeros((steps, lanes), np.int64)
    for t in range(steps):
        model.predict()
        part = room >> _U(_MIX_BITS)
        place = np.minimum(value // part, _U((1 << _MIX_BITS) - 1))
        start = model.start[model.context]
        choice = (place >= start[:, 1]).astype(np.int64) + (place >= start[:, 2])
        k = model.context * 3 + choice
        value -= part * model.start.ravel()[k]
        room = part * model.size[k]
        part = room >> _U(_ID_BITS)
        rare = choice == 2
        now = np.where(choice == 0, model.second >> 2, model.first >> 2)
        now[rare] = model.ids_at((value[rare] // part[rare]).astype(np.int64))
        value -= np.where(rare, part * model.id_start[now], _U(0))
        room = part * np.where(rare, model.id_size[now], _U(_IDS))
        small = room < _U(1 << 30)
        after = np.minimum(at + 1, len(stream) - 1)
        value = np.where(small, value << _WORD | (stream[at] & _U(3)) << _LOW | stream[after] >> _U(2), value)
        room = np.where(small, room << _WORD, room)
        at = np.where(small, after, at)
        rows[t] = now
        model.learn(now, choice)
    return rows.T.ravel()[:n]
