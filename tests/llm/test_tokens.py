"""Token ids, packing, token files and edit-aware counts against plain encoding."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from searchkin.llm.packing import PackingPlan, pack_documents
from searchkin.llm.range_coder import decode_ids, encode_ids
from searchkin.llm.token_counts import CountTree, count_after_edits, segments
from searchkin.llm.token_files import read_token_files, write_token_files
from searchkin.llm.tokenizer import encoder, vocabulary_path
from searchkin.session import new_work_dir

SIGNS = ["ab", "Zürich", "c", " ", " ", "\n", "é", "  ", "12", "'s", ".", "漢字", " ", "　", "\x85", "<|endoftext|>", "🙂", "\r"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up_texts(n, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(SIGNS) for _ in range(pick.randrange(40))) for _ in range(n)] + [None, ""]


def test_ids_equal_whole_encoding():
    texts = made_up_texts(5000)
    ids, at = encoder(vocabulary_path()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == plain_ids(texts)


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 5000, 70001])
@pytest.mark.parametrize("vocabulary", [3, 50257])
def test_range_coder_round_trip(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n)
    assert np.array_equal(decode_ids(encode_ids(ids, vocabulary), vocabulary), ids)


def test_range_coder_learns():
    ids = np.tile(np.random.default_rng(2).integers(0, 50257, 500), 200)
    assert len(encode_ids(ids, 50257)) < len(ids) / 2


def test_packing_plan_uses_little_more_than_the_material():
    lengths = np.random.default_rng(3).integers(1, 129, 20_000)
    sizes, n = np.unique(lengths, return_counts=True)
    plan = PackingPlan(dict(zip(sizes.tolist(), n.tolist())), 128)
    ranks = np.concatenate([np.arange(k) for k in n])
    held = np.bincount(plan.sequence_of(np.repeat(sizes, n), ranks), weights=np.repeat(sizes, n))
    assert held.max() <= 128
    assert plan.sequences <= 1.02 * lengths.sum() / 128


def test_packed_pieces_hold_every_id_once(odd):
    rows = pack_documents(odd).toPandas()
    texts = {r.doc_id: r.text for r in odd.collect()}
    for doc_id in (1, 2, 7, 8):
        mine = rows[rows.doc_id == doc_id].sort_values("start")
        whole = np.array(plain_ids([texts[doc_id]])[0] + [0], "<u4").tobytes()
        assert b"".join(bytes(x) for x in mine.ids) == whole
    assert len(rows[rows.doc_id == 4]) == 2 and len(rows[rows.doc_id.isna()]) == 1
    for _, one in rows.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert one.offset.tolist() == [0, *one.length.cumsum().tolist()[:-1]]
        assert one.length.sum() <= 1024


def test_packing_sends_no_token_ids_back_to_python(documents):
    plan = pack_documents(documents([(1, "some words")]))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "ArrowEvalPython [sequence_of(class" in plan


def test_empty_table_packs_to_nothing(documents):
    assert pack_documents(documents([])).count() == 0


def test_token_files_round_trip(spark, odd):
    path = new_work_dir(spark, "test-tokens")
    write_token_files(odd, path)
    found = read_token_files(spark, path).orderBy("start").collect()
    expected = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in found] == [r.doc_id for r in expected]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [x + [2] for x in plain_ids([r.text for r in expected])]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()[:-1]]


def test_damaged_block_is_noticed(spark, odd):
    path, other = new_work_dir(spark, "test-tokens"), new_work_dir(spark, "test-tokens")
    write_token_files(odd, path)
    spark.read.parquet(path).selectExpr("part", "block", "n_ids", "vocabulary", "doc_ids", "has_id", "doc_tokens", "ids", "checksum + 1 as checksum").write.parquet(other)
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, other).count()


def test_edited_trees_equal_new_counts():
    encode = encoder(vocabulary_path()).encode
    count = lambda texts: np.diff(encode(pa.array(texts, pa.string()))[1]).tolist()
    pick = random.Random(4)
    for text in made_up_texts(1500, seed=5)[:-2]:
        parts = segments(text, 5)
        tree, edits, at = CountTree(parts, count(parts)), [], 0
        while at <= len(text) and pick.random() < 0.7:
            start = pick.randrange(at, len(text) + 1)
            end = min(len(text), start + pick.randrange(9))
            edits.append((start, end, "".join(pick.choice(SIGNS) for _ in range(pick.randrange(4)))))
            at = end + 1
        new = text
        for start, end, put in reversed(edits):
            new = new[:start] + put + new[end:]
        tree.edit(edits, count)
        assert "".join(tree.parts) == new
        assert tree.total == count([new])[0] == sum(tree.sums[tree.size :])


def test_edits_touch_only_their_segments(spark):
    rows = [(1, "plain words here " * 1000, [(5, 5, "er")]), (2, None, None), (3, "abc", [(2, 9, "x"), (None, 1, "y")])]
    found = count_after_edits(spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>"))
    found = {r.doc_id: r for r in found.collect()}
    assert 0 < found[1].encoded_again < 2100
    assert found[2].n_tokens == 0 and found[3].n_tokens == found[3].tokens_before
