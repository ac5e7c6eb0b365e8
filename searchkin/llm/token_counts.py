"""Keep token counts current while texts are edited, without encoding them again.

Each text is cut where its tokens cannot cross, and a tree holds the token counts of
the segments and their sums. An edit re-encodes the segments that it touches, with a
neighbour where the edit spoils the cut between them, and updates the sums above.

Edits of a text are ``start, end, text`` in characters of the original, with ``end``
exclusive. Null edits, and those outside the text, change nothing; of edits that
overlap, the first holds. Null texts count as empty. Repeated documents are counted
each, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.llm.tokenizer import encoder, vocabulary_path

SEGMENT = 1000
_CUT = re.compile(r" (?=[!-~])")


def segments(text: str, length: int = SEGMENT) -> list[str]:
    """Parts of at least ``length`` characters; each but the first begins with a space and a printable sign."""
    out, at = [], 0
    while cut := _CUT.search(text, at + length):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class CountTree:
    """A text's segments and a binary tree of their token counts."""

    def __init__(self, parts: list[str], counts: list[int]) -> None:
        self.parts = parts
        self.size = 1 << max(0, (len(parts) - 1).bit_length())
        self.sums = [0] * self.size + counts + [0] * (self.size - len(counts))
        for k in range(self.size - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]
        self.starts = [0]
        for part in parts:
            self.starts.append(self.starts[-1] + len(part))

    @property
    def total(self) -> int:
        return self.sums[1]

    def set_count(self, leaf: int, n: int) -> None:
        k = leaf + self.size
        change = n - self.sums[k]
        while k and change:
            self.sums[k] += change
            k //= 2

    def edit(self, edits: list[tuple[int, int, str]], count: Callable[[list[str]], list[int]]) -> int:
        """Apply edits of the original text; returns how many characters were encoded again."""
        parts, changed, last = list(self.parts), set(), self.starts[-1]
        leaf_of = lambda at: max(0, min(len(self.parts), bisect_right(self.starts, at)) - 1)
        valid, end = [], 0
        for a, b, new in sorted(edits):
            if end <= a <= b <= last:
                valid.append((a, b, new))
                end = b
        for a, b, new in reversed(valid):  # from the end, so that places before stay right
            i, j = leaf_of(min(a, last - 1)), leaf_of(max(a, b - 1, 0) if b > a else min(a, last - 1))
            tail = parts[j][b - self.starts[j] :]
            parts[i] = parts[i][: a - self.starts[i]] + new + tail
            for k in range(i + 1, j + 1):
                parts[k] = ""
            changed.update(range(i, j + 1))
        for k in sorted(changed, reverse=True):  # a cut that no longer holds joins the segment to the one before
            if k and parts[k] and not _CUT.match(parts[k]):
                before = k - 1
                while before and not parts[before]:
                    before -= 1
                parts[before], parts[k] = parts[before] + parts[k], ""
                changed.add(before)
        again = sorted(changed)
        for k, n in zip(again, count([parts[k] for k in again])):
            self.set_count(k, n)
        self.parts = parts
        return sum(len(parts[k]) for k in again)


def count_after_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``doc_id, text, edits`` before and after each text's edits.

    ``edits`` is an array of ``start, end, text``. ``encoded_again`` counts the characters
    of the segments that the edits touched.
    """
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode

        def tokens(texts: list[str]) -> list[int]:
            ends = encode(pa.array(texts, pa.string()))[1].tolist()
            return [b - a for a, b in zip(ends, ends[1:])]

        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                rows = batch.slice(i, 512)
                parts = [segments(x or "") for x in rows.column("text").to_pylist()]
                counts, at, out = tokens([x for p in parts for x in p]), 0, []
                for doc_id, p, edits in zip(rows.column("doc_id").to_pylist(), parts, rows.column("edits").to_pylist()):
                    tree = CountTree(p, counts[at : at + len(p)])
                    at += len(p)
                    before = tree.total
                    usable = [(e["start"], e["end"], e["text"] or "") for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
                    again = tree.edit(usable, tokens) if usable else 0
                    out.append({"doc_id": doc_id, "tokens_before": before, "n_tokens": tree.total, "n_edits": len(usable), "encoded_again": again})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("doc_id", pa.int64()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()), ("n_edits", pa.int64()), ("encoded_again", pa.int64())]))

    edits = F.col("edits").cast("array<struct<start:int,end:int,text:string>>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), edits.alias("edits")).mapInArrow(count, "doc_id long, tokens_before long, n_tokens long, n_edits long, encoded_again long")
