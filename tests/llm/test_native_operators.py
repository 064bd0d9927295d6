"""Personal data, tool calls, neighbours and components on small made-up rows."""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.llm.neighbours import Tree, nearest
from dimforge.llm.personal_data import all_spans, find_personal_data, redacted, written_spans
from dimforge.llm.tool_calls import link_tool_calls
from dimforge.session import run_folder

# Addresses, numbers and keys are made up for the tests.
TEXTS = [
    "Mail é a.b+c@mail.example.com_d@x.org, or a@b", "1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111 or 4111111111111112",
    "+1 (555) 555-0100 then +12 and +1 555 555 0100 4111111111111111", None, "", "9" * 50_000, "a" * 100_000 + "@", "日本 x@y.zz",
]
FORMATS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
           ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(FORMATS):
        if kind == "email" and len(text) > 10_000:
            continue  # the plain pattern tries every place of a long run; this text has no address
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_formats_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = find_personal_data(docs, run_folder(spark, "test")).select("doc_id", written_spans(F.col("base_spans")))
    assert dict(map(tuple, got.collect())) == {i: plain_spans(t or "") for i, t in enumerate(TEXTS)}


def test_patterns_reveal_identifiers_and_redaction_hides_them(spark):
    keys = [f"{i:02d}ab{'0123456789abcdef' * 2}" for i in range(8)]
    rows = [(i, f"some words api_key = {k} and on") for i, k in enumerate(keys)] + [
        (20, "now api_key = short-key-77 is used"), (21, "the part short-key-78 is no secret"), (22, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("base_spans", F.lit(1))
    found = find_personal_data(docs, run_folder(spark, "test"))
    clean = found.select("doc_id", redacted(F.col("text"), all_spans("base_spans", "more_spans")).alias("clean"))
    got = dict(map(tuple, clean.collect()))
    assert got[20] == "now api_key = [SECRET] is used" and got[0] == "some words api_key = [SECRET] and on"
    assert got[21] == rows[9][1] and got[22] is None


def test_tool_calls_are_linked_ordered_and_validated(spark):
    calls = [("c", 1, "a", "find", '{"n": 2, "q": "x"}'), ("c", 1, "b", "find", '{"q": {"$result": "a"}}'),
             ("c", 2, "d", "find", "{broken"), ("c", 3, "e", "nope", "{}"), ("c", 4, "f", "find", '{"q":"y","z":{"$result":"g"}}'),
             ("c", 4, "g", "find", '{"q":"y","z":{"$result":"f"}}'), ("c", 9, "a", "find", "{}"), (None, 1, "a", "find", "{}")]
    results = [("c", 2, "a", 'said "hi"'), ("c", 0, "d", "too early"), ("c", 5, "nobody", "x"), ("x", 2, "b", "other talk")]
    schemas = [("find", [("q", "string", True), ("n", "integer", False)])]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string"),
                          spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
                          spark.createDataFrame(schemas, "name string, fields array<struct<name:string,type:string,required:boolean>>"),
                          run_folder(spark, "test"))
    by_id = {r["call_id"]: r for r in got.collect()}
    assert len(by_id) == got.count() == 6
    assert by_id["a"]["json"] == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"said \\"hi\\""}'
    assert {k: r["step"] for k, r in by_id.items()} == {"a": 0, "b": 1, "d": 0, "e": 0, "f": None, "g": None}
    assert {k: r["linked"] for k, r in by_id.items() if r["linked"]} == {"a": True}
    assert {k: r["problems"] for k, r in by_id.items()} == {
        "a": [], "b": ["not string: q"], "d": ["arguments are no JSON object"], "e": ["unknown tool"],
        "f": ["unknown z"], "g": ["unknown z"]}


def test_calls_that_wait_for_later_turns_come_after_them(spark):
    # Made-up calls: a long row of backward references, one forward reference, and one overtaken call.
    waits = {f"k{i}": (i, [f"k{i - 1}"] if i else []) for i in range(40)}
    waits |= {"x": (3, ["k20"]), "y": (5, ["x"]), "z": (30, ["y", "k2"]), "self": (1, ["self"]), "lost": (2, ["nobody"]), "none": (None, ["k1"])}
    calls = [("c", turn, k, "t", json.dumps({str(i): {"$result": n} for i, n in enumerate(needs)})) for k, (turn, needs) in waits.items()]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string"),
                          spark.createDataFrame([], "conv_id string, turn int, call_id string, content string"),
                          spark.createDataFrame([], "name string, fields array<struct<name:string,type:string,required:boolean>>"),
                          run_folder(spark, "test"))
    rows = {r["call_id"]: r for r in got.collect()}
    assert rows.keys() == waits.keys() and [k for k, r in rows.items() if r["step"] is None] == ["self"]
    assert (rows["x"]["ready"], rows["y"]["ready"], rows["z"]["ready"]) == (20, 20, 30)
    place = lambda k: (rows[k]["ready"], rows[k]["step"] or 0, rows[k]["turn"] or 0)
    assert all(place(n) < place(k) for k, (_, needs) in waits.items() for n in needs if n in waits and n != k)


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).astype("float32").round(1)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, []), (1004, [None] * 8), (None, [1.0] * 8), rows[7]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(3)
    got = nearest(table, F.col("vec_id") % 10 == 0, count=5)
    exact = vectors.astype(float)
    want = []
    for q in range(0, 300, 10):
        scores = np.einsum("ij,j->i", exact, exact[q])
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i)) for k, i in enumerate(order)]
    assert sorted(tuple(r)[:3] for r in got.collect()) == want
    assert nearest(table.limit(0), F.lit(True)).isEmpty()


def test_neighbours_of_a_deep_tree_with_many_ties(spark):
    """More different vectors than several leaves hold; hundreds have the same product with a query."""
    ids = np.random.default_rng(4).permutation(3000)
    vectors = np.column_stack([np.arange(3000) % 4 + 1, np.arange(3000) % 61, np.arange(3000)]).astype(float)[ids]
    vectors[:2] = [[5, 0, 0], [0, 3, 0]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest(table.repartition(3), F.col("vec_id") < 2, count=30)
    want = []
    for q in range(2):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:30]
        want += [(q, k + 1, int(i), scores[i]) for k, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want


def test_relaxed_search_reads_less_and_finds_most():
    random = np.random.default_rng(6)
    vectors = random.normal(size=(40, 8))[random.integers(0, 40, 4000)] + random.normal(size=(4000, 8)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    exact = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :10]
    read = []

    class Counted(Tree):
        def _read_leaf(self, leaf, which):
            read[-1] += len(leaf) * len(which)
            super()._read_leaf(leaf, which)

    for factor, recall in ((1.0, 1.0), (1.5, 0.95)):
        read.append(0)
        found, _ = Counted(vectors, leaf=64).search(vectors[:200], 10, factor)
        assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, exact)]) >= recall
    assert read[1] <= read[0] < 0.5 * 200 * 4000


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(20)] + [(100, k) for k in range(101, 110)] + [(200, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), run_folder(spark, "test"))
    assert dict(map(tuple, got.collect())) == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 110)}}


def test_a_text_of_many_addresses_and_identifiers(spark):
    """Made-up log lines; work has to grow with their number, not with its square."""
    count = 20_000
    text = " ".join(f"10.{i % 250}.{i // 250}.7 user{i:08d}" for i in range(count))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs, run_folder(spark, "test"))
    row = found.select("base_spans", redacted(F.col("text"), F.col("base_spans")).alias("clean")).first()
    plain = list(re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text))
    assert [(s.start, s.end) for s in row.base_spans if s.kind == "ip"] == [m.span() for m in plain]
    assert len(row.base_spans) == count and row.clean == re.sub(r"10(\.[0-9]+){3}", "[IP]", text)
