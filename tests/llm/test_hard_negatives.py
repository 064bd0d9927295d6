"""Hard negatives against scores of all pairs, and how much the bounds save."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import hard_negatives as mining
from dimforge.session import run_folder

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows, is_anchor, positives=5, negatives=5, percent=80):
    usable = {(i, tuple(math.floor(256 * x) for x in v), lab) for i, v, lab in rows
              if None not in (i, lab) and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    out = []
    for a in usable:
        if not is_anchor(a[0]):
            continue
        others = sorted((-score(a, b), b[0], b[2]) for b in usable if b[0] != a[0] and len(b[1]) == len(a[1]))
        for near, p, _ in [o for o in others if o[2] == a[2]][:positives]:
            window = [o for o in others if o[2] != a[2] and percent * -near <= 100 * -o[0] <= 100 * -near]
            out += [(a[0], p, rank, n, -near, -far) for rank, (far, n, _) in enumerate(window[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every=3):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("Score", F.lit("x"))
    found = mining.hard_negatives(df, F.col("vec_id") % every == 0, run_folder(spark, "hard_negatives"))
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("anchors, shard", [(4096, 1 << 21), (7, 200)])
def test_equals_all_pairs(spark, monkeypatch, anchors, shard):
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    monkeypatch.setattr(mining, "SHARD", shard)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    near = [(i, (centres[i % 6] + rng.normal(size=8) * 0.01 * (i % 4)).tolist(), int(rng.integers(4))) for i in range(150)]
    odd = [(300, None, 1), (303, [], 1), (306, [None] + [1.0] * 7, 1), (309, [float("nan")] * 8, 1), (312, [float("inf")] * 8, 1),
           (315, [0.0] * 8, 1), (318, [1.0, 2.0], 2), (319, [1.0, 2.0], 2), (320, [1.0, 1.9], 3), (321, centres[0].tolist(), None),
           (None, centres[0].tolist(), 1), near[0], near[0]]
    assert mined(spark, near + odd) == expected(near + odd, lambda i: i % 3 == 0)


def test_scores_beyond_double_precision(spark):
    rows = [(i, [2.0**21 + i / 256, 1.0], i % 2) for i in range(12)]
    assert mined(spark, rows) == expected(rows, lambda i: i % 3 == 0)


def test_no_rows(spark):
    assert mined(spark, []) == []


def test_bounds_spare_most_scores_among_near_copies():
    rng = np.random.default_rng(1)
    anchors = np.floor(256 * (np.repeat(rng.normal(size=(3, 32)), 40, axis=0) + rng.normal(size=(120, 32)) * 0.01))
    rows = np.floor(256 * np.concatenate([rng.normal(size=(3000, 32)), anchors[:50] / 256]))
    exact = rows @ anchors.T
    low, high = exact.max(0) * 0.8, exact.max(0)
    seen = {}
    parent, edge = mining.spanning_tree(anchors)
    computed = mining.scores_within(anchors, parent, edge, low, high, rows, lambda i, which, scores: seen.update({i: (which, scores)}))
    for i in range(len(anchors)):
        want = np.flatnonzero((exact[:, i] >= low[i]) & (exact[:, i] <= high[i]))
        assert (seen[i][0] == want).all() and (seen[i][1] == exact[want, i]).all()
    assert computed < 0.2 * exact.size
