"""Text operators against plain re-implementations, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimforge.llm import repeated_passages as repeated
from dimforge.llm.contamination import find_items
from dimforge.llm.language import fit, with_language
from dimforge.llm.licences import find_licences
from dimforge.llm.licence_texts import LICENCES, PHRASES
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.packing import pack
from dimforge.llm.repeated_passages import repeated_passages
from dimforge.llm.token_counts import with_token_counts
from dimforge.session import run_folder
from tests.llm.rows import NON_SPACE, documents, sentence, words

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def bag(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("block_words", [1, 2_000_000])
def test_items_are_found_window_by_window(spark, docs, block_words):
    passage = sentence(2, 60).split()
    items = [(1, " ".join(passage[5:30])), (2, "one"), (3, sentence(99, 20)), (4, None), (5, " "), (1, " ".join(passage[5:30])),
             (6, " ".join(passage[40:49]))]
    got = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    want = []
    for doc_id, text in documents():
        own, hit, met = words(text), set(), set()
        for item, content in items:
            parts = words(content)
            n = min(10, len(parts))
            for i in range(len(parts) - n + 1 if n else 0):
                for k in range(len(own) - n + 1):
                    if own[k] == parts[i] and own[k:k + n] == parts[i:i + n]:
                        hit |= set(range(k, k + n))
                        met.add(str(item))
        want.append((doc_id, len(own), len(hit), sorted(met)))
    assert bag(got.select("doc_id", "n_words", "n_hit", "item_ids").collect()) == bag(want)
    longest = got.where("doc_id = 11").first()
    assert (longest["longest_words"], longest["longest_start"], longest["longest_item"]) == (25, 85, "1")


def test_longest_matches_equal_plain_search(spark):
    """Texts of very few different words, so that windows overlap and repeat."""
    r = random.Random(5)
    made = lambda most: " ".join(r.choice("aab") for _ in range(r.randint(0, most)))
    rows, items = [(i, made(60)) for i in range(60)], [(i, made(25)) for i in range(6)]
    got = find_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window=6)
    found = {x["doc_id"]: x for x in got.collect()}
    for doc_id, text in rows:
        own, best, met = text.split(), (0, 0, None), set()
        for item, parts in ((i, t.split()) for i, t in items):
            for b in range(len(parts)):
                for p in range(len(own)):
                    n = 0
                    while p + n < len(own) and b + n < len(parts) and own[p + n] == parts[b + n]:
                        n += 1
                    if n >= min(6, len(parts)):
                        met.add(str(item))
                        best = max(best, (n, -p, -item))
        row = found[doc_id]
        assert row["item_ids"] == sorted(met)
        if met:
            assert (row["longest_words"], row["longest_start"], row["longest_item"]) == (best[0], -best[1], str(-best[2]))


def test_one_word_many_times(spark):
    """Work must grow with the texts, not with the number of places where each item word fits."""
    rows = spark.createDataFrame([(1, "same " * 100_000), (2, "other")], SCHEMA)
    got = find_items(rows, spark.createDataFrame([(1, "same " * 1000)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(x["n_hit"], x["longest_words"], x["longest_start"]) for x in got] == [(100_000, 1000, 0), (0, 0, None)]


def test_no_items_and_no_documents(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).where("n_hit > 0").isEmpty()
    assert find_items(docs.limit(0), none).isEmpty()


def test_new_columns_replace_those_of_the_same_name(docs):
    got = find_licences(docs.withColumn("N_Words", F.lit("x")).withColumn("extra", F.lit(1)))
    assert got.columns == ["doc_id", "text", "extra", "n_words", "phrases", "licences"]


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, docs, shingle):
    rows = documents()
    sets = []
    for _, text in rows:
        own = words(text, NON_SPACE)
        sets.append({tuple(own[i:i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    got = near_duplicates(docs, run_folder(spark, "test"), shingle=shingle)
    assert bag(got.collect()) == bag(want)
    assert near_duplicates(docs.limit(0), run_folder(spark, "test")).isEmpty()


def test_repeated_passages_equal_all_windows(spark, docs):
    owners = defaultdict(set)
    texts = {(i, t) for i, t in documents() if i is not None and t}
    for doc_id, text in texts:
        own = words(text)
        for k in range(len(own) - 49):
            owners[tuple(own[k:k + 50])].add(doc_id)
    want = set()
    for doc_id, text in texts:
        own, begin, end = words(text), None, None
        for k in range(len(own) - 49):
            if len(owners[tuple(own[k:k + 50])]) > 1:
                if begin is not None and k > end:
                    want.add((doc_id, begin, end))
                    begin = None
                begin, end = k if begin is None else begin, k + 50
        if begin is not None:
            want.add((doc_id, begin, end))
    got = repeated_passages(docs, run_folder(spark, "test")).collect()
    assert bag(r[:3] for r in got) == bag(want) and {(11, 80, 140), (12, 0, 60)} <= want
    assert all(r["other"] != r["doc_id"] for r in got)


def test_a_passage_that_very_many_texts_have_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated, "ENTRIES_PER_TASK", 4)
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{'x ' * i}{passage} end{i}") for i in range(40)], "doc_id int, text string")
    found = repeated_passages(docs, run_folder(spark, "test")).collect()
    # Texts that start with x share all but the first of them with the next one.
    assert bag(r[:3] for r in found) == bag((i, int(i == 39), i + 60) for i in range(40))
    assert all(r["other"] != r["doc_id"] for r in found)


def test_licences_and_phrases(spark):
    mit = LICENCES["mit"].split()
    rows = [(1, "Out under the MIT License, under the mit\nlicense."), (2, "CC BY-NC and the Apache License, Version 2.0"),
            (3, "start " + LICENCES["mit"] + " end"), (4, " ".join([*mit[:70], "changed", *mit[71:]])),
            (5, " ".join(mit[:20])), (6, None), (7, "under the mit"), (8, "")]
    got = {r["doc_id"]: r for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text in rows:
        own = words(text)
        want = [(label, i) for phrase, label in PHRASES.items() for i in range(len(own))
                if own[i:i + len(phrase.split())] == phrase.split()]
        assert bag(got[doc_id]["phrases"]) == bag(want) and got[doc_id]["n_words"] == len(own)
    assert [(x["label"], x["start"], x["covered"]) for x in got[3]["licences"]] == [("mit", 1, 1.0)]
    assert [x["label"] for x in got[4]["licences"]] == ["mit"] and not got[5]["licences"]


def test_language_on_held_out_texts(spark):
    made = {"aa": "lorda mina tessu", "bb": "krzt wzyk prch"}  # two made-up languages
    rows = [(i, " ".join(made[lang].split()[(i * k) % 3] for k in range(1, 40)), lang) for i in range(120) for lang in made]
    labelled = spark.createDataFrame([*rows, (999, "tessu", None)], SCHEMA + ", lang string")
    model = fit(labelled, F.col("doc_id") % 4 != 2)
    got = with_language(labelled.where("doc_id % 4 = 2"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert got[0] > 0.95
    odd = with_language(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "–")], SCHEMA), model)
    assert {tuple(r) for r in odd.select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert fit(labelled.limit(0), F.lit(True)) is None


def test_token_counts_and_packing_equal_the_library(spark, docs, definition):
    from tokenizers import Tokenizer
    extra = [(50, "It's 'tis we'll\n\n  go <|endoftext|> 12½ ok"), (51, "<|endoftext|>"), (52, "日本語 　 ok")]
    rows = [*documents(), *extra]
    docs = docs.union(spark.createDataFrame(extra, SCHEMA))
    ids = [x.ids for x in Tokenizer.from_str(definition).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    got = with_token_counts(docs, definition).select("doc_id", "n_tokens")
    assert bag(got.collect()) == bag((r[0], len(x)) for r, x in zip(rows, ids))

    pieces = pack(docs, definition, run_folder(spark, "test"), group=8).collect()
    want = []
    for (doc_id, _), own in zip(rows, ids):
        own = [*own, 0]
        for k in range(0, len(own), 1024):
            part = own[k:k + 1024]
            want.append((doc_id, k, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)), len(own)))
    assert bag(r[:5] for r in pieces) == bag(want)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_a_large_group_of_near_copies_meets_in_few_pairs(spark):
    """Every copy is linked with some others, no copy with all, and pairs grow with the group and not with its square."""
    base = sentence(11, 150).split()
    rows = [(i, " ".join(f"own{i}" if k == i % 150 or k == (i * 7 + 3) % 150 else w for k, w in enumerate(base))) for i in range(600)]
    folder = run_folder(spark, "near")
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, shingle=2, percent=80)
    assert {r.component_id for r in found.collect()} == {0}
    assert spark.read.parquet(f"{folder}/near").count() < 6 * len(rows)


def test_a_bucket_of_several_clusters_finds_links_between_them(spark):
    """Links that no pivot shows: chains in which only neighbours are alike."""
    words_of = lambda chain, step: [f"c{chain}w{k}" for k in range(step * 8, step * 8 + 160)]
    rows = [(chain * 100 + step, " ".join(words_of(chain, step))) for chain in range(3) for step in range(25)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), run_folder(spark, "near"), shingle=2, percent=80)
    assert {r.id: r.component_id for r in found.collect()} == {i: i // 100 * 100 for i, _ in rows}
