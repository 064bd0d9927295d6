"""Numbering, first-per-key and aligned union against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from dimforge.operators import relational as rel


def test_sequence_id_is_dense_and_ordered(spark):
    rnd = random.Random(5)
    data = [(rnd.randrange(50), rnd.choice(["x", "y", None])) for _ in range(500)]
    data += [(7, "dup")] * 5
    df = spark.createDataFrame(data, "o int, v string").repartition(7)
    out = rel.sequence_id(df, ["o"], "id", start=1, partitions=5).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(data) + 1))
    by_id = sorted(out, key=lambda r: r["id"])
    assert [r["o"] for r in by_id] == sorted(r[0] for r in data)
    dup_ids = sorted(r["id"] for r in out if r["v"] == "dup")
    assert dup_ids == list(range(dup_ids[0], dup_ids[0] + 5))


def test_sequence_id_from_zero_on_empty_and_single(spark):
    empty = spark.createDataFrame([], "o int")
    assert rel.sequence_id(empty, ["o"], "id", start=0).count() == 0
    single = spark.createDataFrame([(3,)], "o int")
    assert [r["id"] for r in rel.sequence_id(single, ["o"], "id", start=0).collect()] == [0]


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 5, "z")], "k int, o int, v string")
    first = sorted(tuple(r) for r in rel.first_per_key(df, "k", "o").collect())
    last = sorted(tuple(r) for r in rel.first_per_key(df, "k", "o", last=True).collect())
    assert first == [(1, 1, "a"), (2, 5, "z")]
    assert last == [(1, 3, "c"), (2, 5, "z")]


def test_union_aligned_pads_and_sorts(spark):
    a = spark.createDataFrame([(1, "x")], "b int, a string")
    b = spark.createDataFrame([(2.0,)], "c double")
    out = rel.union_aligned(a, b)
    assert out.columns == ["a", "b", "c"]
    assert sorted(out.collect(), key=str) == sorted([("x", 1, None), (None, None, 2.0)], key=str)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()),
                           T.StructField("c", T.DoubleType())])
    assert rel.union_aligned(a, b, schema=schema).schema["b"].dataType == T.LongType()


def test_lookup_first_never_fans_out(spark):
    left = spark.createDataFrame([(1, "t"), (2, "u"), (3, None)], "id int, title string")
    right = spark.createDataFrame([("t", "S2", 2), ("t", "S1", 1), ("v", "S9", 1)], "title string, sid string, o int")
    out = sorted(tuple(r) for r in rel.lookup_first(left, right, [("title", "title")], "o", ["sid"]).collect())
    assert out == [(1, "t", "S1"), (2, "u", None), (3, None, None)]


def test_labels_become_codes_and_columns_are_renamed_by_position(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, kind string")
    codes = spark.createDataFrame([("a", 10)], "label string, code int")
    coded = rel.encode_by_table(rows, "kind", codes, "label", "code")
    assert [tuple(r) for r in rel.preview(coded, 3, order="n").collect()] == [(1, 10), (2, None), (3, None)]
    assert rel.rename_positional(rows, ["id"]).columns == ["id", "kind"]
