"""Find licence notices in texts by ordered signature rules.

A rule is a phrase pattern with a label, a priority and keywords. Rules combine the
names of licences with the ways a text refers to one. Only texts with a keyword are
matched, and only against the rules of that keyword. A match inside that of a rule of
higher priority, or inside a longer one of the same priority, says nothing new and is
dropped. Places of the base phrases always count.

Words are runs of letters, digits and signs beyond ASCII, A-Z taken as a-z; anything
else may stand between them. Null texts hold no words. Repeated documents are reported
each, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents
from searchkin.llm.textarrays import joined_bytes, slices

#: Phrases whose every place is reported, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences: label, the words of its name as a pattern, and a keyword that every match holds.
NAMES = [
    ("agpl", r"(gnu )?affero (general )?public licen[sc]e( version \d( \d)?| v \d)?", "affero"),
    ("apache", r"apache (software )?licen[sc]e( version \d( \d)?| v?\d( \d)?)?", "apache"),
    ("artistic", r"(clarified )?artistic licen[sc]e( \d( \d)?)?", "artistic"),
    ("boost", r"boost software licen[sc]e( version \d( \d)?)?", "boost"),
    ("bsd", r"((two|three|four|[0234]) clause |simplified |modified |new )?bsd( [0234] clause)?( style)? licen[sc]e", "bsd"),
    ("cc-by-nc", r"cc by nc( \d( \d)?)?", "nc"),
    ("cc-by-nc-nd", r"cc by nc nd( \d( \d)?)?", "nd"),
    ("cc-by-nc-sa", r"cc by nc sa( \d( \d)?)?", "sa"),
    ("cc-by-nd", r"cc by nd( \d( \d)?)?", "nd"),
    ("cc-by-sa", r"cc by sa( \d( \d)?)?", "sa"),
    ("cc-by", r"creative commons attribution( \d( \d)?)?( international)?", "commons"),
    ("cc-by-nc", r"creative commons attribution non ?commercial( \d( \d)?)?", "commons"),
    ("cc-by-sa", r"creative commons attribution share ?alike( \d( \d)?)?", "commons"),
    ("cc0", r"(cc0( \d( \d)?)?|creative commons zero)", "c"),
    ("cddl", r"common development and distribution licen[sc]e", "distribution"),
    ("cecill", r"cecill( [bc])? (free software )?licen[sc]e", "cecill"),
    ("cpl", r"common public licen[sc]e", "common"),
    ("ecl", r"educational community licen[sc]e", "educational"),
    ("epl", r"eclipse public licen[sc]e( version \d( \d)?| v \d( \d)?)?", "eclipse"),
    ("eupl", r"european union public licen[sc]e", "european"),
    ("fdl", r"(gnu )?free documentation licen[sc]e( version \d( \d)?)?", "documentation"),
    ("gpl", r"(gnu )?general public licen[sc]e( version \d( \d)?| v \d)?", "general"),
    ("gpl", r"gnu gpl( ?v?\d( \d)?)?", "gpl"),
    ("isc", r"isc licen[sc]e", "isc"),
    ("lgpl", r"(gnu )?(lesser|library) general public licen[sc]e( version \d( \d)?| v \d)?", "general"),
    ("lppl", r"latex project public licen[sc]e", "latex"),
    ("mit", r"(the )?mit licen[sc]e", "mit"),
    ("mpl", r"mozilla public licen[sc]e( version \d( \d)?| v \d( \d)?)?", "mozilla"),
    ("ms-pl", r"microsoft public licen[sc]e", "microsoft"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "microsoft"),
    ("odbl", r"open (data commons open )?database licen[sc]e", "database"),
    ("ofl", r"(sil )?open font licen[sc]e( version \d( \d)?)?", "font"),
    ("osl", r"open software licen[sc]e", "open"),
    ("php", r"php licen[sc]e( version \d( \d+)?)?", "php"),
    ("psf", r"python software foundation licen[sc]e", "python"),
    ("qpl", r"q public licen[sc]e", "public"),
    ("unlicense", r"(the )?unlicense", "unlicense"),
    ("upl", r"universal permissive licen[sc]e", "permissive"),
    ("wtfpl", r"do what the fuck you want to public licen[sc]e", "want"),
    ("x11", r"x11 licen[sc]e", "x11"),
    ("zlib", r"zlib( libpng)? licen[sc]e", "zlib"),
    ("zpl", r"zope public licen[sc]e", "zope"),
]
#: How a text refers to a licence: the words around its name, the priority and the confidence.
CONTEXTS = [
    (r"(dual )?licensed under (the )?(terms of )?(the )?{}", 5, 0.98),
    (r"(released|distributed|available|published|provided) under (the )?(terms of )?(the )?{}", 5, 0.95),
    (r"(subject to|according to|governed by) (the )?(terms of )?(the )?{}", 4, 0.9),
    (r"(see|read|copy of) (the )?{}", 3, 0.8),
    (r"spdx license identifier {}", 6, 0.99),
    (r"{}", 1, 0.6),
]
#: Notices that name no licence: label, pattern, keyword, priority and confidence.
NOTICES = [
    ("copyright", r"copyright( c)? (19|20)\d\d", "copyright", 2, 0.7),
    ("copyright", r"copyright (holder|owner|notice)s?", "copyright", 1, 0.5),
    ("no-warranty", r"without warrant(y|ies) of any kind", "warrant", 2, 0.8),
    ("permission", r"permission is hereby granted free of charge", "permission", 3, 0.9),
    ("permission", r"redistribution and use in source and binary forms", "redistribution", 3, 0.9),
    ("public-domain", r"(released into|dedicated to|in) the public domain", "domain", 2, 0.8),
]

_GAP = "[\x00-/:-`{-\x7f]+"
_WORD = "0-9a-z\x80-\U0010ffff"


@dataclass(frozen=True)
class Rule:
    """One signature; ``base`` marks a phrase whose places all count."""

    label: str
    pattern: re.Pattern
    keyword: str
    priority: int
    confidence: float
    base: bool = False


def _pattern(words: str) -> re.Pattern:
    return re.compile(f"(?<![{_WORD}]){words.replace(' ', _GAP)}(?![{_WORD}])")


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, the most telling first."""
    named = [Rule(label, _pattern(context.format(f"(?:{name})")), key, priority, confidence) for label, name, key in NAMES for context, priority, confidence in CONTEXTS]
    notices = [Rule(label, _pattern(words), key, priority, confidence) for label, words, key, priority, confidence in NOTICES]
    base = [Rule(label, _pattern(words), words.split()[-2], 0, 0.5, True) for words, label in BASE.items()]
    return tuple(sorted([*named, *notices, *base], key=lambda r: -r.priority))


#: Every rule's match holds one of these, so a text without them needs no rule.
_GATE = r"licen[sc]e|copyright|reserved|warrant|permission|redistribution|domain|general|gpl|commons|cc0|(^|[\x00-/:-`{-\x7f])cc[\x00-/:-`{-\x7f]"


def detect(text: str) -> list[tuple[int, int, Rule]]:
    """Matches in a text in lower case, those inside more telling ones left out.

    ``starts`` and ``ends`` are the widest kept matches, both ascending, so the last one that
    starts before a match reaches furthest and alone tells whether any holds it.
    """
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    ends: list[int] = []
    holds: dict[str, bool] = {}
    found = []
    for rule in signature_rules():
        if rule.keyword not in holds:
            holds[rule.keyword] = rule.keyword in text
        if holds[rule.keyword]:
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0])):
        before = bisect_right(starts, start)
        if rule.base:
            kept.append((start, end, rule))
        elif not before or ends[before - 1] < end:
            kept.append((start, end, rule))
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
    return kept


_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _report(text: str) -> dict:
    found = detect(text)
    places = sorted(start for start, _, rule in found if rule.base)
    word = lambda at: len(re.findall(f"[{_WORD}]+", text[:at]))
    missed = 1.0
    for _, _, rule in found:
        missed *= 1 - rule.confidence
    return {
        "n_base": len(places),
        "first_word": word(places[0]) if places else None,
        "last_word": word(places[-1]) if places else None,
        "base_labels": ",".join(sorted({r.label for _, _, r in found if r.base})),
        "labels": ",".join(sorted({r.label for _, _, r in found})),
        "score": 1 - missed,
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document its words, the places of base phrases, all labels and a confidence from 0 to 1."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = _report("")
        for batch in batches:
            for row, part in slices(batch.column("text"), 1 << 20):
                lower = pc.ascii_lower(pc.fill_null(part, ""))
                data, starts = joined_bytes(lower)
                inside = np.take(_IN_WORD, data)
                begins = np.flatnonzero(inside & ~np.insert(inside[:-1], 0, False))
                rows = [nothing] * len(part)
                for k in np.flatnonzero(pc.match_substring_regex(lower, _GATE).to_numpy(zero_copy_only=False)).tolist():
                    rows[k] = _report(lower[k].as_py())
                columns = {name: pa.array([r[name] for r in rows], kind) for name, kind in (("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()))}
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(row, len(part)), "n_words": pa.array(np.diff(np.searchsorted(begins, starts))), **columns})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, _RESULT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the licence notices found in them."""
    return scan_licenses(read_documents(spark, data_dir))
