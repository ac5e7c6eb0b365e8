"""Token alignment against plain encoding and a comparison of all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from searchkin.llm.token_alignment import PIECES, align_tokenizers, merge_pieces, overlaps
from searchkin.llm.tokenizer import vocabulary_path

SIGNS = ["ab", "Zürich", "c", " ", " ", "\n", "é", "  ", "12", "'s", ".", "漢字", "　", "\x85", "<|endoftext|>", "<s>", "<0x41>", "🙂", "\r", "\x00", "unbelievable tokenizers", "straight"]


def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def spans(parts):
    at, out = 0, []
    for x in parts:
        out.append((at, at + len(x)))
        at += len(x)
    return out


def expected(rows):
    """Rows by comparing every token of one side with every token of the other."""
    a, b = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=piece_path())
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    docs, count = [], Counter()
    for doc_id, text in rows:
        whole = f" {text}".encode()
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            docs.append((doc_id, 0, 0, 0, [], ""))
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (p, q) in zip(ids_a, at_a) for y, (r, s) in zip(ids_b, at_b) if p < s and r < q]
        count.update(links)
        edges = sorted({q for _, q in at_a} & {s for _, s in at_b})
        groups = []
        for low, high in zip([0, *edges], edges):
            part = lambda ids, at: ",".join(str(i) for i, (p, q) in zip(ids, at) if low <= p and q <= high)
            groups.append(f"{part(ids_a, at_a)}|{part(ids_b, at_b)}")
        docs.append((doc_id, len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [(d, n_a, n_b, g, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), h) for d, n_a, n_b, g, links, h in docs]


def test_alignment_equals_comparing_all_tokens(documents):
    pick = random.Random(6)
    rows = [(i, "".join(pick.choice(SIGNS) for _ in range(pick.randrange(40)))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, " "), (503, "a▁b"), (503, "a▁b"), (None, "no id"), (504, "  two  "), (505, "repeated"), (505, "repeated"), (506, "▁ x")]
    found = align_tokenizers(documents(rows).repartition(5), vocabulary_path(), piece_path()).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, expected(rows)))


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_give_the_same_overlaps_as_one_merge(work):
    random_ends = lambda seed, p: np.append(np.flatnonzero(np.random.default_rng(seed).random(3000) < p), 3000)
    for a, b in [(random_ends(1, 0.4), random_ends(2, 0.4)), (random_ends(3, 0.01), random_ends(4, 0.9)), (np.array([3000]), random_ends(5, 0.5)), (np.arange(1, 3001), np.arange(1, 3001))]:
        for x, y in zip(overlaps(a, b, work), overlaps(a, b, len(a) + len(b))):
            assert np.array_equal(x, y)
        from_a, from_b = merge_pieces(a, b, work)
        assert set(np.diff(from_a + from_b)[:-1].tolist()) <= {work}


def test_long_text_and_empty_table(odd, documents):
    found = {r.doc_id: r for r in align_tokenizers(odd, vocabulary_path(), piece_path()).collect()}
    assert found[8].n_links > 0 and found[1].n_a == found[2].n_a == 0 and found[1].groups_sha256 == ""
    assert align_tokenizers(documents([]), vocabulary_path(), piece_path()).count() == 0


def test_texts_without_tokens_only(documents):
    found = align_tokenizers(documents([(1, None), (2, ""), (3, "▁")]), vocabulary_path(), piece_path()).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2, 3)]
