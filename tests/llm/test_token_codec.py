"""Token ids against the library that defines the vocabulary, and the way back."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dimforge.llm import jobs
from dimforge.llm.token_codec import PerfectHash, load_vocabulary, with_decoded, with_token_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_text()


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=load_vocabulary(ranks).ranks, special_tokens={})


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5000])
def test_perfect_hash_has_one_slot_for_each_key(size):
    keys = np.random.default_rng(3).choice(np.arange(1, 10**6), size, replace=False).astype(np.uint64) * np.uint64(0x123456789ABCDEF)
    table = PerfectHash.build(keys, np.arange(size))
    assert len(table.keys) == size
    assert (table.find(keys) == np.arange(size)).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_repeated_keys_are_refused():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], np.uint64), np.arange(2))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text() | st.text(alphabet="the cat's'll  \n\t12,é漢😀\U00013460ᲊ"), max_size=5))
def test_ids_equal_the_librarys(ranks, plain, texts):
    ids, offsets = load_vocabulary(ranks).encode(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == [plain.encode_ordinary(t or "") for t in texts]


def test_long_runs_merge_in_time(ranks, plain):
    text = "ab" * 20_000 + " " * 50_000 + "<|endoftext|>"
    assert load_vocabulary(ranks).encode(pa.array([text]))[0].tolist() == plain.encode_ordinary(text)


def test_texts_come_back_whole(spark, ranks):
    texts = [None, "", "Zoë's  café\n", "😀" * 9, "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr("*", "1 AS Token_Ids", "2 AS Decoded")
    coded = with_decoded(with_token_ids(docs, ranks), ranks)
    assert coded.columns == ["n", "text", "token_ids", "decoded"]
    assert {r.n: bytes(r.decoded).decode() for r in coded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert with_decoded(with_token_ids(docs.limit(0), ranks), ranks).collect() == []


def test_parts_of_a_token_list_decode_alone(spark, ranks):
    lists = spark.createDataFrame([([0, 1],), ([],), (None,)], "ids array<int>")
    assert [len(r.decoded) for r in with_decoded(lists, ranks, ids="ids").collect()] == [2, 0, 0]


def test_job_fingerprints(spark, data_dir, plain):
    import hashlib
    got = {r.doc_id: tuple(r)[1:] for r in jobs.token_round_trip(spark, data_dir).collect()}
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = plain.encode_ordinary(row.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), row.text or "")]
        assert got[row.doc_id] == (len(ids), *digests)
