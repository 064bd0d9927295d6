"""Passages that several documents share, found around minimisers.

A minimiser is a place whose next few words have the smallest hash for some way around.  A shared
run of words has the same minimiser in every document.  Runs meet there by hash: first the
minimisers that several documents have, then the runs around them.  Runs that overlap are joined to
passages.  Sorting the suffixes at minimisers and comparing neighbours would be less work, but it
can lose a passage: a third document that goes on longer to the right comes between two that
share more on the left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.words import ALPHANUMERIC, Words, add_columns, hash_parts, split_words

#: Words of a suffix that are compared at first.
LEAD = 8

#: Entries of one minimiser that a task compares.
ENTRIES_PER_TASK = 20_000


def minimisers(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words inside a text: its first word, its minimiser, and that one's lead hash.

    The minimiser is where the ``LEAD`` words with the smallest hash start, the first of several.
    """
    room = np.maximum(words.counts() - length + 1, 0)
    n = len(words.hashes)
    if not room.any():
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    leads = np.arange(n - LEAD + 1)
    hashes = hash_parts(words.hashes.copy(), leads, leads + LEAD)
    around = length - LEAD + 1
    starts = np.concatenate([np.arange(a, a + k) for a, k in zip(words.offsets[:-1], room) if k])
    nearest = np.lib.stride_tricks.sliding_window_view(hashes, around)
    places = np.concatenate([nearest[starts[i:i + 4096]].argmin(1) for i in range(0, len(starts), 4096)]) + starts
    return starts, places, hashes[places]


def _as_lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """One list of numbers per text; ``text`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()),
                                    pa.array(values.astype(np.int64)))


def _suffixes(length: int) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC)
        starts, _, leads = minimisers(words, length)
        text = np.searchsorted(words.offsets, starts, "right") - 1
        order = np.lexsort((leads, text))
        text, leads = text[order], leads[order]
        new = np.ones(len(leads), bool)
        new[1:] = (leads[1:] != leads[:-1]) | (text[1:] != text[:-1])
        return [_as_lists(leads[new].view(np.int64), text[new], len(texts))]
    return compute


def _runs(length: int) -> Callable[..., list[pa.Array]]:
    """The runs around each minimiser that another document has too, in one entry per minimiser."""
    entry = pa.struct([("lead", pa.int64()), ("start", pa.int64()), ("runs", pa.binary())])

    def compute(texts: pa.Array, shared: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC)
        starts, places, leads = minimisers(words, length)
        text = np.searchsorted(words.offsets, starts, "right") - 1
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        leads = leads.view(np.int64)
        wanted = np.zeros(len(starts), bool)
        for i in range(len(texts)):
            a, b = bounds[i], bounds[i + 1]
            if b > a:
                wanted[a:b] = np.isin(leads[a:b], shared[i].values.to_numpy())
        starts, places, leads, text = starts[wanted], places[wanted], leads[wanted], text[wanted]
        if not len(starts):
            return [pa.array([[]] * len(texts), pa.list_(entry))]
        hashes = hash_parts(words.hashes.copy(), starts, starts + length)
        first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (text[1:] != text[:-1])))
        parts = [x.tobytes() for x in np.split(hashes, first[1:])]
        rows = pa.StructArray.from_arrays([pa.array(leads[first]), pa.array(starts[first] - words.offsets[text[first]]),
                                           pa.array(parts, pa.binary())], fields=list(entry))
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32()), rows)]
    return compute


def _single_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct run of a batch, with the smallest and largest id that has it."""
    for batch in batches:
        parts = batch.column("runs").to_pylist()
        runs = np.frombuffer(b"".join(parts), np.int64)
        row = pa.array(np.repeat(np.arange(len(parts)), [len(x) // 8 for x in parts]))
        table = pa.table({"lead": batch.column("lead").take(row), "run": runs, "id": batch.column("id").take(row)})
        table = table.group_by(["lead", "run"]).aggregate([("id", "min"), ("id", "max")])
        yield from table.rename_columns(["lead", "run", "low", "high"]).to_batches()


def _matches(length: int):
    """The stretches of each entry whose runs other documents have, with one of those documents.

    The runs that several documents have come in rows of their own, before the entries of their minimiser.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lead, ordered = [], None, True
        for batch in batches:
            new = batch.filter(batch.column("runs").is_null()).select(["lead", "run", "low", "high"])
            if len(new):
                known, ordered = [*known, new], False
            entries = batch.filter(batch.column("runs").is_valid())
            if len(entries):
                if not ordered:
                    table = pa.Table.from_batches(known).combine_chunks().sort_by("run")
                    known, ordered = table.to_batches(), True
                    runs = table.column("run").to_numpy()
                if known:
                    yield _stretches(entries, table, runs, length)
            # Entries of the last minimiser can go on in the next batch; the others are done.
            last = batch.column("lead")[-1].as_py() if len(batch) else lead
            if last != lead:
                lead = last
                known = [part for x in known if len(part := x.filter(pc.equal(x.column("lead"), lead)))]
                ordered = False
    return run


def _stretches(entries: pa.RecordBatch, known: pa.Table, known_runs: np.ndarray, length: int) -> pa.RecordBatch:
    parts = entries.column("runs").to_pylist()
    runs = np.frombuffer(b"".join(parts), np.int64)
    sizes = np.array([len(x) // 8 for x in parts])
    row = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + entries.column("start").to_numpy()[row]
    match = np.minimum(np.searchsorted(known_runs, runs), len(known_runs) - 1)
    found = np.flatnonzero(known_runs[match] == runs)
    row, place, match = row[found], place[found], match[found]
    new = np.append(True, (row[1:] != row[:-1]) | (np.diff(place) > length))[:len(row)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    picked = entries.select(["id", "version"]).take(pa.array(row[first]))
    low, high = (known.column(c).combine_chunks().take(pa.array(match[first])) for c in ("low", "high"))
    other = pc.if_else(pc.equal(low, picked.column("id")), high, low)
    return pa.RecordBatch.from_arrays([*picked.columns, pa.array(place[first]), pa.array(place[last] + length), other],
                                      names=["id", "version", "start", "end", "other"])


def repeated_passages(docs: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                      words: int = 50) -> DataFrame:
    """Passages of ``words`` words or more that stand in documents of different ids.

    One row per document and passage: ``doc_id``; ``start`` and ``end`` in words from 0, the end
    exclusive; and ``other``, the id of one other document that has the passage's first words.
    Passages that overlap are one.  Words are letters and digits with A-Z lower-cased.  Texts that are
    null, or shorter than ``words``, have no passages, and neither have rows without an id.  Rows that
    repeat an id and text count once; what only rows of one id share is not repeated.  Other columns
    are not read.  Tables of the run are written to ``folder``, which must be new and shared by the cluster.
    """
    if words < 2 * LEAD:
        raise ValueError(f"passages must have {2 * LEAD} words or more")
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    leads = add_columns(rows, "text", "leads array<bigint>", _suffixes(words)).select("id", F.explode("leads").alias("lead"))
    leads = written(leads, "suffixes")
    common = leads.groupBy("lead").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("lead")
    shared = leads.join(common, "lead").groupBy("id").agg(F.collect_set("lead").alias("shared"))

    around = add_columns(rows.join(shared, "id"), "text", "entries array<struct<lead:bigint,start:bigint,runs:binary>>",
                         _runs(words), ("shared",))
    # The text is gone after this step; its hash tells rows of one id apart.
    around = (around.select("id", F.xxhash64("text").alias("version"), F.explode("entries").alias("entry"))
                    .select("id", "version", "entry.*"))
    around = written(around, "runs")
    single = around.select("lead", "runs", "id").mapInArrow(_single_runs, f"lead long, run long, low {id_type}, high {id_type}")
    known = single.groupBy("lead", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    # The entries of a minimiser that very many texts have are dealt to several tasks, each with all its known runs.
    crowded = (around.groupBy("lead").agg(F.ceil(F.count("*") / ENTRIES_PER_TASK).cast("int").alias("shares"))
                     .where("shares > 1").select(F.col("lead").alias("crowded"), "shares"))
    spread = lambda rows: rows.join(F.broadcast(crowded), F.col("lead") == F.col("crowded"), "left").drop("crowded")
    entries = spread(around).withColumn("share", F.coalesce(F.expr("pmod(xxhash64(id, start), shares)"), F.lit(0)).cast("int"))
    known = spread(known).withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)))
    met = (entries.drop("shares").unionByName(known.drop("shares"), allowMissingColumns=True)
                  .repartition("lead", "share").sortWithinPartitions("lead", "share", F.asc_nulls_first("start")))
    found = met.mapInArrow(_matches(words), f"id {id_type}, version long, start long, end long, other {id_type}").distinct()

    by_place = Window.partitionBy("id", "version").orderBy("start", "end")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(by_place)
    return (found.withColumn("reach", reach).withColumn("passage", number)
                 .groupBy("id", "version", "passage")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("other", "start").alias("other"))
                 .select(F.col("id").alias(doc_id), "start", "end", "other"))
