"""Groups of near-duplicate documents through SetSketch registers.

A document is the set of its word shingles.  Its sketch has one register per hash function: the
smallest hash value over the set, seen as an exponential variable and truncated to exponentially
spaced steps.  Registers of a union are the larger of each pair, and two sets agree in a register
about as often as their Jaccard similarity says.

Documents with the same set are one class from the start.  Classes that agree in a whole band of
registers meet in a bucket and are compared with the bucket's pivot, never all with all.  The
likelihood of the registers' order, with both set sizes known, rules out hopeless pairs; every
other pair is confirmed on the full sets.  All bands prefer the same pivots, so that near copies
meet few of them.  Plausible pairs form clusters.  Where a cluster still holds several components,
or a bucket several clusters, the members outside the main one meet the others in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.llm.words import NON_SPACE, add_columns, mix, shingles, split_words

#: 40 bands of 6 registers miss a pair at similarity 0.8 about 5 times in a million.
BANDS, ROWS = 40, 6
#: Register steps grow by this factor, and registers start at a rate of RATE.
STEP, RATE = 1.001, 20.0
#: Members of a block when many have to meet many.
BLOCK = 1024
#: A pair is ruled out if its registers are this many times e less likely at the wanted similarity.
RULED_OUT = 25.0


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes, sorted, in one array, and where each set begins and ends."""
    made = shingles(split_words(texts, NON_SPACE), size)
    text = made.text_of_word()
    order = np.lexsort((made.hashes, text))
    text, hashes = text[order], made.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers of the sets that begin at ``starts``; none may be empty."""
    out = np.empty((len(starts), count), np.uint16)
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(count):
            least = np.minimum.reduceat(hashes * factors[k], starts).astype(np.float64)
            value = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
            out[:, k] = np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, 65535)
    return out


def set_keys(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """128 bits that name each set; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        one = mix(np.add.reduceat(hashes, starts) + counts.astype(np.uint64))
        two = mix(np.add.reduceat(mix(hashes), starts))
    return [row.tobytes() for row in np.stack([one, two], axis=1)]


def _signatures(size: int, count: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = distinct_shingles(texts, size)
        counts = np.diff(offsets)
        full = np.flatnonzero(counts)
        keys: list[bytes | None] = [None] * len(texts)
        sketches: list[bytes | None] = [None] * len(texts)
        if len(full):
            starts = offsets[:-1][full]
            rows = registers(hashes, starts, count)
            for i, key, row in zip(full.tolist(), set_keys(hashes, starts, counts[full]), rows):
                keys[i], sketches[i] = key, row.tobytes()
        return [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
    return compute


def _keyed_sets(size: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = distinct_shingles(texts, size)
        counts = np.diff(offsets)
        full = np.flatnonzero(counts)
        keys: list[bytes | None] = [None] * len(texts)
        if len(full):
            for i, key in zip(full.tolist(), set_keys(hashes, offsets[:-1][full], counts[full])):
                keys[i] = key
        members = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return [pa.array(keys, pa.binary()), pa.array(members, pa.binary())]
    return compute


def log_likelihood(more: np.ndarray, less: np.ndarray, count: int, a: np.ndarray, b: np.ndarray,
                   similarity: np.ndarray) -> np.ndarray:
    """How likely ``more`` and ``less`` registers of set A above and below those of B are, for sets of
    ``a`` and ``b`` members with this similarity."""
    u, v = a / (a + b), b / (a + b)
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    above, below = p(u - v * similarity), p(v - u * similarity)
    same = np.clip(1 - above - below, 1e-9, 1)
    return more * np.log(above) + less * np.log(below) + (count - more - less) * np.log(same)


def likely_similarity(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray,
                      similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest similarity of sets of ``a`` and ``b`` members with registers ``x`` and ``y``, and
    whether those registers allow ``similarity``."""
    count = x.shape[-1]
    more, less = (x > y).sum(1), (x < y).sum(1)
    top = np.minimum(a, b) / np.maximum(a, b)
    grid = np.linspace(0, 1, 101)
    each = np.stack([log_likelihood(more, less, count, a, b, np.minimum(j, top)) for j in grid])
    wanted = log_likelihood(more, less, count, a, b, np.minimum(similarity, top))
    likely = np.minimum(grid[each.argmax(0)], top)
    return likely, (top >= similarity - 1e-9) & ((likely >= similarity) | (each.max(0) - wanted <= RULED_OUT))


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _estimate(similarity: float):
    """Keep the pairs whose registers allow ``similarity``, with the likeliest similarity of each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = _sketches(batch.column("sketch_a")), _sketches(batch.column("sketch_b"))
                a, b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                likely, keep = likely_similarity(x, y, a, b, similarity)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likely)],
                                                 names=["a", "b", "likely"]).filter(pa.array(keep))
    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                    for x, y in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _numbered(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The same number for the same bytes in all columns."""
    numbers: dict[bytes, int] = {}
    return [np.array([numbers.setdefault(x, len(numbers)) for x in column.to_pylist()]) for column in columns]


def _link_across(percent: int):
    """Links from the members on the left to other components on the right, one for each component."""
    def run(few: pa.Table, others: pa.Table) -> pa.Table:
        links: list[tuple[bytes, bytes]] = []
        if len(few) and len(others):
            known, sizes = _sketches(others.column("sketch")), others.column("n").to_numpy().astype(float)
            keys, members = others.column("key").to_pylist(), others.column("members")
            own_roots, roots = _numbered(few.column("root"), others.column("root"))
            own = zip(few.column("key").to_pylist(), own_roots.tolist(), _sketches(few.column("sketch")),
                      few.column("n").to_numpy().astype(float), few.column("members"))
            for key, root, sketch, size, content in own:
                likely, keep = likely_similarity(sketch[None, :], known, np.full(len(sizes), size), sizes, percent / 100)
                near = np.flatnonzero(keep & (roots != root))
                content, met = np.frombuffer(content.as_py(), np.uint64), set()
                for i in near[np.argsort(-likely[near], kind="stable")].tolist():
                    if roots[i] not in met and similar(content, np.frombuffer(members[i].as_py(), np.uint64), percent):
                        met.add(roots[i])
                        links.append((key, keys[i]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})
    return run


def _plausible_across(similarity: float):
    """Pairs of a member on the left and one of another part on the right that their registers do not rule out."""
    def run(few: pa.Table, others: pa.Table) -> pa.Table:
        pairs: list[tuple[bytes, bytes]] = []
        if len(few) and len(others):
            known, sizes = _sketches(others.column("sketch")), others.column("n").to_numpy().astype(float)
            keys = others.column("key").to_pylist()
            own_roots, roots = _numbered(few.column("root"), others.column("root"))
            own = zip(few.column("key").to_pylist(), own_roots.tolist(), _sketches(few.column("sketch")),
                      few.column("n").to_numpy().astype(float))
            for key, root, sketch, size in own:
                _, keep = likely_similarity(sketch[None, :], known, np.full(len(sizes), size), sizes, similarity)
                pairs += [(min(key, keys[i]), max(key, keys[i])) for i in np.flatnonzero(keep & (roots != root)).tolist()]
        return pa.table({"a": pa.array([x for x, _ in pairs], pa.binary()), "b": pa.array([y for _, y in pairs], pa.binary())})
    return run


class _Search:
    """The written tables of one run, and the steps that use them."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str, size: int, percent: int, folder: str):
        self.spark, self.folder, self.size, self.percent = docs.sparkSession, folder, size, percent
        self.docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        signed = add_columns(self.docs, "text", "n_shingles long, key binary, sketch binary",
                             _signatures(size, BANDS * ROWS)).drop("text")
        self.signed = self.written(signed, "signatures")
        classes = (self.signed.where("key is not null").groupBy("key")
                       .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
        self.classes = self.written(classes, "classes")
        width = 2 * ROWS
        bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                            lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width))))
        rows = self.classes.select("key", F.explode(bands).alias("band"))
        crowded = (rows.groupBy("band").agg(F.count("*").alias("members"),
                                            F.min_by("key", F.xxhash64("key")).alias("pivot"))
                       .where("members > 1"))
        self.buckets = self.written(rows.join(crowded, "band").select("band", "key", "pivot"), "buckets")

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def plausible(self, pairs: DataFrame, name: str) -> DataFrame:
        """Pairs that their registers do not rule out."""
        side = lambda s: self.classes.select(F.col("key").alias(s), F.col("sketch").alias(f"sketch_{s}"),
                                             F.col("n").alias(f"n_{s}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b")
        return self.written(joined.mapInArrow(_estimate(self.percent / 100),
                                              "a binary, b binary, likely double"), name)

    def full_sets(self, pairs: DataFrame, name: str) -> DataFrame:
        """The full set of every class in ``pairs``, from one document each."""
        keys = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "key")
        ids = self.classes.join(keys, "key", "left_semi").select("id").distinct()
        texts = self.docs.join(ids, self.docs.id.eqNullSafe(ids.id), "left_semi").select("text")
        made = add_columns(texts, "text", "key binary, members binary", _keyed_sets(self.size)).drop("text")
        # Rows that repeat an id can hold other texts: the key says which are meant.
        made = made.join(keys, "key", "left_semi").groupBy("key").agg(F.first("members").alias("members"))
        return self.written(made, name)

    def confirmed(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        side = lambda s: sets.select(F.col("key").alias(s), F.col("members").alias(f"set_{s}"))
        joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
        return self.written(joined.mapInArrow(_confirm(self.percent), "a binary, b binary"), name)

    def labelled(self, links: DataFrame, name: str) -> DataFrame:
        return self.written(connected_components(links, f"{self.folder}/{name}-rounds"), name)

    def across(self, rows: DataFrame, group: str, least: int, more: list[DataFrame], run, name: str) -> DataFrame:
        """Pairs that ``run`` finds between the parts of each group.

        ``rows`` hold a ``group``, a ``key`` and the ``root`` that names the key's part.  Members outside a group's
        largest part meet all its members, in blocks of a bounded size, and no pair is a row before it is found.
        Groups of fewer than ``least`` members are left out.  ``more`` are tables with further columns by ``key``.
        """
        parts = rows.groupBy(group, "root").agg(F.count("*").alias("members"))
        mixed = (parts.groupBy(group).agg(F.count("*").alias("parts"), F.sum("members").alias("all"),
                                          F.max(F.struct("members", "root")).alias("main"))
                      .where((F.col("parts") > 1) & (F.col("all") >= least))
                      .select(group, F.col("main.root").alias("main"),
                              F.ceil((F.col("all") - F.col("main.members")) / BLOCK).alias("lefts"),
                              F.ceil(F.col("all") / BLOCK).alias("rights")))
        rows = rows.select(group, "key", "root").join(mixed, group)
        for columns in (self.classes.drop("id"), *more):
            rows = rows.join(columns, "key")
        rows = self.written(rows, f"{name}-rows")
        again = self.spark.read.parquet(f"{self.folder}/{name}-rows")  # a table cannot meet itself under one name
        block = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        columns = [c for c in rows.columns if c not in ("main", "lefts", "rights")]
        few = rows.where("root != main").select(*columns, block("lefts").alias("left"), every("rights").alias("right"))
        others = again.select(*columns, every("lefts").alias("left"), block("rights").alias("right"))
        keys = [group, "left", "right"]
        found = few.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(run, "a binary, b binary")
        return self.written(found.distinct(), name)

    def inside(self, clusters: DataFrame, labels: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """Links between the components of a cluster of plausible pairs."""
        rows = (clusters.select(F.col("node").alias("key"), F.col("root").alias("cluster"))
                        .join(labels.withColumnRenamed("node", "key"), "key", "left")
                        .select("key", "cluster", F.coalesce("root", "key").alias("root")))
        return self.across(rows, "cluster", 3, [sets], _link_across(self.percent), name)

    def between(self, clusters: DataFrame, name: str) -> DataFrame:
        """Plausible pairs of a bucket that lie in different clusters and have not met through its pivot."""
        rows = (self.buckets.where("key != pivot").join(clusters.withColumnRenamed("node", "key"), "key", "left")
                    .select("band", "key", F.coalesce("root", "key").alias("root")))
        return self.across(rows, "band", 2, [], _plausible_across(self.percent / 100), name)

    def with_components(self, labels: DataFrame) -> DataFrame:
        classes = (self.classes.select("key", "id").join(labels.withColumnRenamed("node", "key"), "key", "left")
                       .select("key", "id", F.coalesce("root", "key").alias("root")))
        least = classes.groupBy("root").agg(F.min("id").alias("least"))
        named = classes.join(least, "root").select("key", "least")
        return (self.signed.join(named, "key", "left")
                    .select("id", "n_shingles", F.coalesce("least", "id").alias("component_id")))


def near_duplicates(docs: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of ``shingle``-word shingles share at least ``percent``
    hundredths of their union.  Words are parts between white space, with A-Z lower-cased; a text
    of fewer words is one shingle.  ``component_id`` is the smallest id reachable through links.
    A text that is null or has no words is linked with nothing, not even its own kind.  Rows that
    repeat stay and share a component.  Other columns are not read.  Tables of the run are written
    to ``folder``, which must be new and shared by the cluster.
    """
    run = _Search(docs, doc_id, text, shingle, percent, folder)
    pairs = (run.buckets.where("key != pivot")
                .select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b")).distinct())
    near = run.plausible(pairs, "near")
    sets = run.full_sets(near, "sets")
    labels = run.labelled(run.confirmed(near, sets, "links-near"), "labels-near")
    clusters = run.labelled(near, "clusters")
    # From here on a node's root stands for all links that led to it.
    known = labels.select(F.col("node").alias("a"), F.col("root").alias("b"))
    links = known.union(run.inside(clusters, labels, sets, "links-inside"))
    rest = run.between(clusters, "near-rest")
    if not rest.isEmpty():
        links = links.union(run.confirmed(rest, run.full_sets(rest, "sets-rest"), "links-rest"))
    labels = run.labelled(links, "labels-rest")
    return run.with_components(labels)
