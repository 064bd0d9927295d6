"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

The score of two rows is the inner product of their vectors, in whole numbers.  Anchors are dealt into
groups, and a group's anchors are joined by the shortest spanning tree.  Along an edge a row's score
changes by no more than the length of the edge times the length of the row's vector.  The scores at a
parent thus bound those at its children, and only rows whose bounds reach a wanted score are scored
again.  Edges too long to rule out anything are cut: an anchor without a parent scores all rows.

Groups of anchors meet the rows in shards of a bounded size, first those of their own label for the
positives, then all others for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Anchors of a group, numbers in the vectors of a shard, and anchors scored at once.
ANCHORS, SHARD, AT_ONCE = 4096, 1 << 21, 64
#: A vector whose squared length reaches this has scores that fit no 64-bit number.
MOST = float(1 << 62)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and edge length of each vector in the shortest spanning tree; the first one has no parent (-1)."""
    n = len(vectors)
    parent, edge = np.full(n, -1), np.full(n, np.inf)
    norms, outside, at = np.einsum("ij,ij->i", vectors, vectors), np.ones(n, bool), 0
    for _ in range(n - 1):
        outside[at] = False
        away = np.sqrt(np.maximum(norms + norms[at] - 2 * (vectors @ vectors[at]), 0))
        nearer = outside & (away < edge)
        parent[nearer], edge[nearer] = at, away[nearer]
        at = int(np.where(outside, edge, np.inf).argmin())
    return parent, edge


def parents_first(parent: np.ndarray) -> np.ndarray:
    """An order in which every node follows its parent."""
    depth, left = np.where(parent < 0, 0, -1), parent >= 0
    while left.any():
        ready = left & (depth[parent] >= 0)
        depth[ready] = depth[parent[ready]] + 1
        left &= ~ready
    return np.argsort(depth, kind="stable")


def _exact(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding."""
    largest = np.sqrt(np.einsum("ij,ij->i", rows, rows).max(initial=0) * np.einsum("ij,ij->i", columns, columns).max(initial=0))
    if largest < 2.0**52:
        return (rows @ columns.T).astype(np.int64)
    return (rows.astype(np.int64).astype(object) @ columns.astype(np.int64).astype(object).T).astype(np.int64)


def scores_within(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, low: np.ndarray, high: np.ndarray,
                  rows: np.ndarray, use: Callable[[int, np.ndarray, np.ndarray], None]) -> int:
    """Call ``use`` for every anchor with the rows that score from ``low`` to ``high``, and their scores.

    Returns how many scores were computed.
    """
    lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    usual = float(np.median(lengths)) if len(lengths) else 0.0
    # What an edge lets a score change has to stay below the wanted scores, or it rules out next to nothing.
    parent = np.where(edge * usual < np.maximum(np.abs(low), np.abs(high)) / 2, parent, -1)
    waits = np.bincount(parent[parent >= 0], minlength=len(parent))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    computed = 0

    def found(i: int, which: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= low[i]) & (scores <= high[i])
        use(i, which[inside], scores[inside])

    every = np.arange(len(rows))
    roots = np.flatnonzero(parent < 0)
    for first in range(0, len(roots), AT_ONCE):
        some = roots[first:first + AT_ONCE]
        for i, scores in zip(some.tolist(), _exact(anchors[some], rows)):
            computed += len(rows)
            found(i, every, scores)
            if waits[i]:
                bounds[i] = scores.astype(float), scores.astype(float)
    for i in parents_first(parent)[len(roots):].tolist():
        above = int(parent[i])
        # Rounding of distances and lengths must not cost a row.
        change = edge[i] * lengths * (1 + 1e-9) + 1
        least, most = bounds[above][0] - change, bounds[above][1] + change
        waits[above] -= 1
        if not waits[above]:
            del bounds[above]
        near = np.flatnonzero((most >= low[i]) & (least <= high[i]))
        scores = _exact(anchors[i:i + 1], rows[near])[0]
        computed += len(near)
        found(i, near, scores)
        if waits[i]:
            least[near] = most[near] = scores
            bounds[i] = least, most
    return computed


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _join_anchors(group: pa.Table) -> pa.Table:
    parent, edge = spanning_tree(_matrix(group.column("vector")))
    place = pa.array(np.arange(len(group)))
    return group.append_column("place", place).append_column("parent", pa.array(parent)).append_column("edge", pa.array(edge))


def _best(ids: np.ndarray, which: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` of some rows and their scores: highest score, then smallest id."""
    if len(which) > count:
        worst = np.partition(scores, len(scores) - count)[len(scores) - count]
        which, scores = which[scores >= worst], scores[scores >= worst]
    first = np.lexsort((ids[which], -scores))[:count]
    return which[first], scores[first]


def _least(score: int, percent: int) -> int:
    """The smallest whole number that is at least ``percent`` hundredths of ``score``."""
    return -(-percent * score // 100)


def _table(anchors: pa.Table, found: list[tuple], names: list[str]) -> pa.Table:
    """Rows of an anchor's place, some numbers about it, and then ids and scores that are arrays."""
    if not found:
        return pa.table({name: pa.array([], pa.int64()) for name in ["anchor", "mark", *names]})
    *numbers, ids, scores = zip(*found)
    place, *about = [np.repeat(np.array(n, np.int64), [len(s) for s in scores]) for n in numbers]
    arrays = [np.concatenate(each).astype(np.int64) for each in (ids, scores)]
    own = [anchors.column(c).to_numpy()[place] for c in ("id", "mark")]
    return pa.table(dict(zip(["anchor", "mark", *names], [*own, *about, *arrays])))


def _positives(count: int):
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(shard):
            ids, own = shard.column("id").to_numpy(), anchors.column("id").to_numpy()
            rows, asked = _matrix(shard.column("vector")), _matrix(anchors.column("vector"))
            for first in range(0, len(asked), AT_ONCE):
                for i, scores in enumerate(_exact(asked[first:first + AT_ONCE], rows), first):
                    others = np.flatnonzero(ids != own[i])
                    which, scores = _best(ids, others, scores[others], count)
                    found.append((i, ids[which], scores))
        return _table(anchors, found, ["positive", "score"])
    return run


def _negatives(count: int, percent: int):
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(shard):
            anchors = anchors.sort_by("place")
            ids, labels = shard.column("id").to_numpy(), np.array(shard.column("label").to_pylist(), object)
            own_labels = anchors.column("label").to_pylist()
            windows = [[(p["rank"], p["positive"], p["score"], _least(p["score"], percent)) for p in each]
                       for each in anchors.column("positives").to_pylist()]

            def use(i: int, which: np.ndarray, scores: np.ndarray) -> None:
                other = labels[which] != own_labels[i]
                which, scores = which[other], scores[other]
                for rank, positive, most, least in windows[i]:
                    inside = (scores >= least) & (scores <= most)
                    best, their = _best(ids, which[inside], scores[inside], count)
                    found.append((i, rank, positive, most, ids[best], their))

            # Anchors without a positive are not here; their children do without a parent.
            place, parent = anchors.column("place").to_numpy(), anchors.column("parent").to_numpy()
            spot = np.minimum(np.searchsorted(place, parent), len(place) - 1)
            scores_within(_matrix(anchors.column("vector")), np.where(place[spot] == parent, spot, -1),
                          anchors.column("edge").to_numpy(), np.array([min(w[3] for w in each) for each in windows]),
                          np.array([max(w[2] for w in each) for each in windows]), _matrix(shard.column("vector")), use)
        return _table(anchors, found, ["n", "positive", "positive_score", "negative", "negative_score"])
    return run


def hard_negatives(rows: DataFrame, is_anchor: Column, folder: str, *, row_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of another label within the positive's reach.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down.  Higher scores come first, then smaller ids.  An anchor's positives are its
    first ``positives`` other rows of the same label.  Negatives score at least ``percent`` hundredths of the
    positive's score and no more than it; the first ``negatives`` of them are returned.

    Rows without an id or label take no part, nor do vectors that are null, empty, or hold a null or a number
    that is not finite, or that are so long that a score could leave the range of 64 bits.  Vectors of
    different lengths never meet.  Rows that repeat id, label and vector count once; a row is no partner of its
    own id.  An anchor without positives or negatives has no row.  Tables of the run are written to ``folder``,
    which must be new and shared by the cluster.
    """
    spark = rows.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    usable = rows.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), is_anchor.alias("asked"),
                         F.col(vector).cast("array<double>").alias("vector")).where(
        "id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    whole = whole.where(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x) < MOST).dropDuplicates(["id", "label", "vector"])
    whole = written(whole.withColumn("mark", F.xxhash64("id", "label", "vector")).withColumn("size", F.size("vector")), "vectors")

    count, asked, longest = whole.agg(F.count("*"), F.count_if("asked"), F.max("size")).first()
    groups, shards = max(1, -(-asked // ANCHORS)), max(1, -(-count * (longest or 1) // SHARD))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = whole.select("size", "label", every(groups).alias("group"), F.pmod("mark", F.lit(shards)).cast("int").alias("shard"),
                          "id", "vector")
    anchors = whole.where("asked").withColumn("group", F.pmod(F.xxhash64("mark"), F.lit(groups)).cast("int")).drop("asked")
    joined = T.StructType([*anchors.schema.fields, *T._parse_datatype_string("place long, parent long, edge double").fields])
    anchors = written(anchors.groupBy("size", "group").applyInArrow(_join_anchors, joined), "anchors")

    keys = ["size", "group", "shard"]
    meet = lambda left, keys, run, schema: left.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(run, schema)
    near = meet(anchors.withColumn("shard", every(shards)), [*keys, "label"], _positives(positives),
                "anchor long, mark long, positive long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "mark").orderBy(F.desc("score"), "positive"))
    near = (near.withColumn("rank", place).where(F.col("rank") <= positives)
                .groupBy("mark", F.col("anchor").alias("id")).agg(F.collect_list(F.struct("rank", "positive", "score")).alias("positives")))
    wanted = written(anchors.join(near, ["mark", "id"]), "positives")

    found = meet(wanted.withColumn("shard", every(shards)), keys, _negatives(negatives, percent),
                 "anchor long, mark long, n long, positive long, positive_score long, negative long, negative_score long")
    place = F.row_number().over(Window.partitionBy("anchor", "mark", "n").orderBy(F.desc("negative_score"), "negative"))
    return (found.withColumn("rank", place).where(F.col("rank") <= negatives)
                 .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                         F.col("negative").alias("negative_id"), "positive_score", "negative_score"))
