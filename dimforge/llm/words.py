"""Words of whole texts as 64-bit hashes, split and hashed a batch at a time inside Arrow tasks.

Splitting works on UTF-8 bytes.  Every separator is ASCII, so cutting bytes equals cutting
characters, and a letter beyond ASCII never meets a separator by accident.  ``A``-``Z`` count
as ``a``-``z``; no other letter changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes handled at once; one longer text is handled alone and whole.
SLICE_BYTES = 1 << 20

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64),
                               np.multiply.accumulate(np.full(n - 1, base, np.uint64))])


_IN_BLOCK = _powers(_BASE, _BLOCK)
_IN_BLOCK_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def _alphabet(separators: Iterable[int]) -> np.ndarray:
    """A random value per byte, equal for both cases of A-Z, and 0 for separators."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    values = mix(folded + np.uint64(0x1234567)) | np.uint64(1)
    values[list(separators)] = 0
    return values


#: Words of digits, letters and every character beyond ASCII.
ALPHANUMERIC = _alphabet([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words of everything but white space.
NON_SPACE = _alphabet([0x20, *range(0x09, 0x0E)])


@dataclass
class Words:
    """Word hashes of several texts: those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; null is empty."""
    texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_parts(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``symbols[starts[i]:ends[i]]``; equal runs have equal hashes.  Overwrites ``symbols``."""
    with np.errstate(over="ignore"):
        blocks = -(-len(symbols) // _BLOCK)
        step = pow(_BASE, _BLOCK, 1 << 64)
        forward, backward = _powers(step, blocks + 1), _powers(pow(step, -1, 1 << 64), blocks + 1)
        for b in range(blocks):
            part = symbols[b * _BLOCK:(b + 1) * _BLOCK]
            part *= _IN_BLOCK[:len(part)]
            part *= forward[b]
        total = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols, out=total[1:])
        return mix((total[ends] - total[starts]) * _IN_BLOCK_INVERSE[starts & (_BLOCK - 1)] * backward[starts >> 16])


def split_words(texts: pa.Array, alphabet: np.ndarray = ALPHANUMERIC) -> Words:
    """Cut every text into words of ``alphabet`` and hash them."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    symbols = alphabet[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = symbols != 0
    edge_before = ~inside[:-2]
    edge_before[offsets[:-1][offsets[:-1] < n]] = True
    starts = np.flatnonzero(inside[1:-1] & edge_before)
    edge_after = ~inside[2:]
    edge_after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside[1:-1] & edge_after) + 1
    return Words(hash_parts(symbols, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> Words:
    """Hashes of ``size`` consecutive words; a text with fewer words, but not none, has one of them all."""
    counts = words.counts()
    h = words.hashes
    with np.errstate(over="ignore"):
        rolled = np.zeros(len(h), np.uint64)
        for k in range(min(size, len(h))):
            rolled[:len(h) - k] = rolled[:len(h) - k] * np.uint64(_BASE) + h[k:]
        rolled = mix(rolled)
        short = np.flatnonzero((counts > 0) & (counts < size))
        for i in short:
            value = 0
            for x in h[words.offsets[i]:words.offsets[i + 1]].tolist():
                value = (value * _BASE + x + 1) & _MASK
            rolled[words.offsets[i]] = value
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    return Words(rolled[ranges(words.offsets[:-1], made)], offsets)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` numbers each, all in one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold at most ``most`` bytes, or one text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def add_columns(docs: DataFrame, text: str, schema: str,
                compute: Callable[..., list[pa.Array]], uses: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from slices of the texts.

    ``compute`` gets the texts, then the columns named in ``uses``, and returns one array for
    each field of ``schema``.  Input columns that have the name of a new column, in any case,
    are replaced.
    """
    new = T._parse_datatype_string(schema)
    taken = {f.name.lower() for f in new.fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken]
    out = T.StructType([*kept, *new.fields])
    kept_names, new_arrow = [f.name for f in kept], to_arrow_schema(new)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            made = compute(piece.column(text), *[piece.column(c) for c in uses])
            columns = [piece.column(c) for c in kept_names]
            columns += [a.cast(f.type) if a.type != f.type else a for a, f in zip(made, new_arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_names, *new_arrow.names])

    return docs.mapInArrow(run, out)
