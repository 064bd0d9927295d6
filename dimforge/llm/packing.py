"""Pack tokenised documents into sequences of a fixed length with little padding.

A document longer than a sequence fills whole sequences first.  What is left of each document is
dealt at random into groups of a bounded size, and each group is packed by itself, longest piece
first, into the first sequence with room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dimforge.llm.byte_bpe import encode
from dimforge.llm.words import slices

#: Pieces that one task packs together.
GROUP = 16_384


class Bins:
    """A tournament tree over the room of bins: each node knows the most room below it."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(0, (count - 1).bit_length())
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; that bin and its room before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        room = most[node]
        most[node] = room - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found, room


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and where it begins there."""
    bins = Bins(len(sizes), room)
    where, begin = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        where[i], left = bins.place(int(sizes[i]))
        begin[i] = room - left
    return where, begin


def _pieces(definition, length: int, end: int, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, offsets = encode(batch.column("text"), definition.value)
            counts = np.diff(offsets) + 1
            ids = np.insert(ids, offsets[1:], end).astype("<u4")
            first = np.cumsum(counts) - counts
            pieces = -(-counts // length)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(counts[row] - start, length)
            begin = first[row] + start
            view = memoryview(ids).cast("B")
            sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)).cast(id_type), pa.array(start), pa.array(size),
                 pa.array(sums, pa.int64()), pa.array(counts[row])],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _pack(length: int):
    def run(group: pa.Table) -> pa.Table:
        where, begin = first_fit_decreasing(group.column("length").to_numpy(), length)
        names = group.column("group").to_numpy()
        group = group.drop_columns(["group"])
        return (group.append_column("sequence_id", pa.array(2 * ((names << 32) + where) + 1))
                     .append_column("offset", pa.array(begin)))
    return run


def pack(docs: DataFrame, definition: str, folder: str, *, doc_id: str = "doc_id", text: str = "text",
         length: int = 1024, end: int = 0, group: int = GROUP) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its token ids and then ``end``; null and empty texts are ``end`` alone.  Each id is
    in one piece, ``start`` counts the ids before it, and ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers.  Pieces lie in their sequence from ``offset`` on without gaps.
    Repeated rows are packed as often as they occur; other columns are not read.  Pieces are written
    to ``folder``, which must be new and shared by the cluster, before they are dealt out, so that a
    task that runs again deals them the same way.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *T._parse_datatype_string(
        "start long, length long, ids_crc32 long, doc_tokens long").fields])
    rows.mapInArrow(_pieces(shared, length, end, to_arrow_type(id_type)), schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    full = (pieces.where(F.col("length") == length)
                  .withColumn("sequence_id", 2 * F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    rest = pieces.where(F.col("length") < length)
    groups = max(1, -(-rest.count() // group))
    dealt = rest.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    out = T.StructType([*schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    packed = dealt.groupBy("group").applyInArrow(_pack(length), out)
    return full.union(packed).withColumnRenamed("id", doc_id)
