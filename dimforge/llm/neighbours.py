"""Nearest neighbours by inner product through vantage-point trees, one per shard.

Vectors get one more coordinate that makes them all equally long, and queries a zero there.  The
largest inner product is then the smallest distance, for which the triangle inequality holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors of a tree, queries that meet a tree at once, and vectors of a leaf.
SHARD, QUERIES, LEAF = 8192, 4096, 512


class Tree:
    """A vantage-point tree: each node splits its vectors by their distance to one of them."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = norms.max(initial=0.0)
        self.points = np.column_stack([vectors, np.sqrt(self.reach - norms)])
        self.leaf = leaf
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = int(rows[0])
        away = np.sqrt(np.maximum(2 * (self.reach - self.points[rows] @ self.points[vantage]), 0))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return vantage, away[order[half]], self._node(rows[order[:half]]), self._node(rows[order[half:]])

    def search(self, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best rows of each query and their inner products; -1 where there are fewer.

        Rows with equal products come in their own order.

        The far side of a node is left out if the triangle inequality, with the gap to it stretched
        by ``factor``, promises nothing nearer than the worst row held.  Factor 1 is exact.
        """
        self.queries = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.best = np.full((len(queries), count), -np.inf)
        self.rows = np.full((len(queries), count), -1)
        self.factor = factor
        # What rounding can add to a distance, and to an inner product.
        self.blur = 1e-7 * np.sqrt(self.lengths + self.reach)
        self.slack = 1e-12 * np.sqrt(self.lengths * self.reach)
        if len(self.points):
            self._visit(self.root, np.arange(len(queries)))
        return self.rows, self.best

    def _distance(self, which: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.lengths[which] + self.reach - 2 * products, 0))

    def _visit(self, node, which: np.ndarray) -> None:
        if not len(which):
            return
        if isinstance(node, np.ndarray):
            self._read_leaf(node, which)
            return
        vantage, border, inner, outer = node
        gap = self._distance(which, self.queries[which] @ self.points[vantage]) - border
        inside = gap < 0
        self._visit(inner, which[inside])
        self._visit(outer, which[~inside])
        worst = self._distance(which, self.best[which].min(1))
        again = np.abs(gap) * self.factor <= worst + self.blur[which]
        self._visit(outer, which[inside & again])
        self._visit(inner, which[~inside & again])

    def _read_leaf(self, leaf: np.ndarray, which: np.ndarray) -> None:
        """Take up rows that are as good as the worst held, ties included."""
        products = self.queries[which] @ self.points[leaf].T
        count = self.best.shape[1]
        bar = self.best[which].min(1)
        if len(leaf) > count:
            bar = np.maximum(bar, np.partition(products, len(leaf) - count, axis=1)[:, len(leaf) - count])
        asked, found = np.nonzero(products >= (bar - self.slack[which])[:, None])
        rows = leaf[found]
        # A product of matrices rounds differently from place to place; these are equal for equal vectors.
        scores = np.concatenate([np.einsum("ij,ij->i", self.queries[which[asked[i:i + 65536]], :-1], self.vectors[rows[i:i + 65536]])
                                 for i in range(0, max(len(rows), 1), 65536)])
        asked = np.concatenate([np.repeat(np.arange(len(which)), count), asked])
        rows = np.concatenate([self.rows[which].ravel(), rows])
        scores = np.concatenate([self.best[which].ravel(), scores])
        order = np.lexsort((rows, -scores, asked))
        begins = np.searchsorted(asked[order], np.arange(len(which)))
        top = order[begins[:, None] + np.arange(count)]
        self.best[which], self.rows[which] = scores[top], rows[top]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _search(count: int, factor: float, id_type: pa.DataType):
    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query": [], "mark": [], "id": [], "score": []}
        if len(queries) and len(shard):
            asked, ids = queries.column("id").to_numpy(), shard.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], _vectors(shard.column("vector"))[order]
            # Equal vectors are one point of the tree, and come back as their first ids.  Points are
            # in the order of those, so that ties between points go to the smaller id too.
            _, first, point = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
            points, point = vectors[np.sort(first)], np.argsort(np.argsort(first))[point.reshape(-1)]
            members = np.argsort(point, kind="stable")
            begins = np.searchsorted(point[members], np.arange(len(points) + 1))
            wanted = _vectors(queries.column("vector"))
            rows, best = Tree(points).search(wanted, min(count + 1, len(points)), factor)
            for q, near in enumerate(rows):
                scores, near = best[q][near >= 0], near[near >= 0]
                each = [members[begins[p]:begins[p + 1]][:count + 1] for p in near]
                row = np.concatenate(each)
                score = np.repeat(scores, [len(x) for x in each])
                other = ids[row] != asked[q]
                row, score = row[other], score[other]
                top = np.lexsort((ids[row], -score))[:count]
                found["query"].append(np.full(len(top), asked[q]))
                found["mark"].append(np.full(len(top), queries.column("mark")[q].as_py()))
                found["id"].append(ids[row[top]])
                found["score"].append(score[top])
        types = {"query": id_type, "mark": pa.int64(), "id": id_type, "score": pa.float64()}
        return pa.table({k: pa.array(np.concatenate(v) if v else [], types[k]) for k, v in found.items()})
    return run


def nearest(vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id", vector: str = "embedding",
            count: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``count`` rows with the largest inner product for each row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  A row
    is no neighbour of its own id.  Vectors that are null, empty, zero, or hold a null or a number that
    is not finite take no part, nor do rows without an id, and vectors of different lengths never
    meet.  Rows that repeat id and vector count once.  ``factor`` stretches the gap by which a branch
    is ruled out: 1 finds the exact answer, more visits fewer branches and can miss rows.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                            is_query.alias("asked")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usable = usable.dropDuplicates(["id", "vector"]).withColumn("mark", F.xxhash64("id", "vector"))
    rows, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    shards, groups = max(1, -(-rows // SHARD)), max(1, -(-asked // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "shard", "group"]
    size = F.size("vector").alias("size")
    stored = usable.select(size, F.pmod("mark", F.lit(shards)).cast("int").alias("shard"), every(groups).alias("group"),
                           "id", "vector")
    wanted = usable.where("asked").select(size, every(shards).alias("shard"),
                                          F.pmod(F.xxhash64("mark"), F.lit(groups)).cast("int").alias("group"),
                                          "id", "mark", "vector")
    schema = T._parse_datatype_string("query long, mark long, id long, score double")
    found = wanted.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(_search(count, factor, pa.int64()), schema)
    place = F.row_number().over(Window.partitionBy("query", "mark").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= count)
                 .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))
