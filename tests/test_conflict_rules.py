"""Keyed load rules: compared with a brute-force replay, idempotent, and independent of batch cuts."""

from __future__ import annotations

import random

from dimforge.operators import loads

TARGET = "k int, a string, b string"
BATCH = "k int, a string, b string, o int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def brute(target, batch, rule):
    table = {r[0]: list(r) for r in target}
    for k, a, b, _o in sorted(batch, key=lambda r: r[3]):
        if rule == "absent":
            table.setdefault(k, [k, a, b])
        elif rule == "columns":
            if k in table:
                table[k][2] = b
            else:
                table[k] = [k, a, b]
        else:
            table[k] = [k, a, b]
    return sorted(tuple(v) for v in table.values())


def make(seed=1):
    rnd = random.Random(seed)
    target = [(k, f"t{k}", f"tb{k}") for k in range(0, 20, 3)]
    batch = [(rnd.randrange(25), f"a{i}", rnd.choice([None, f"b{i}"]), i) for i in range(60)]
    batch.append((99, None, None, 100))
    return target, batch


def apply(spark, rule, target, batch):
    t = spark.createDataFrame(target, TARGET)
    b = spark.createDataFrame(batch, BATCH)
    if rule == "absent":
        return loads.insert_if_absent(t, b, "k", "o")
    if rule == "columns":
        return loads.upsert_columns(t, b, "k", ["b"], "o")
    return loads.upsert_rows(t, b, "k", "o")


def test_rules_match_brute_force_replay(spark):
    target, batch = make()
    for rule in ["absent", "columns", "rows"]:
        assert rows(apply(spark, rule, target, batch)) == brute(target, batch, rule), rule


def test_rules_are_idempotent_and_cut_independent(spark):
    target, batch = make(2)
    for rule in ["absent", "columns", "rows"]:
        once = rows(apply(spark, rule, target, batch))
        twice = rows(apply(spark, rule, once, batch))
        assert once == twice, rule
        state = target
        for piece in (batch[:17], batch[17:40], batch[40:]):
            state = rows(apply(spark, rule, state, piece))
        assert state == once, rule
