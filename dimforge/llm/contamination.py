"""Find passages of evaluation items inside training documents, and drop documents that hold them.

A text is hit where a window of an item's words stands in it; windows are looked up by hash.  For
each hit text, a suffix array over the words that are hit is binary-searched for every suffix of the
items' hit words, which gives the longest verbatim match and its place.  Items reach the tasks in
blocks of a fixed number of words: one more block is one more pass over the texts, never a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import ALPHANUMERIC, Words, add_columns, hash_parts, ranges, split_words

#: Item words that one pass searches for, at 8 bytes each.
BLOCK_WORDS = 2_000_000

FOUND = ("n_words long, n_hit long, hit_words binary, item_ids array<string>, "
         "longest_words long, longest_start long, longest_item string")


@dataclass
class Windows:
    """Windows of evaluation items, by their number of words."""

    names: list[str]
    words: np.ndarray    # hashes of all item words
    items: np.ndarray    # each word's item, as its place in ``names``
    sizes: dict[int, tuple[np.ndarray, np.ndarray]]  # per size: sorted window hashes, and where each window begins


def item_windows(names: list[str], texts: list[str | None], window: int) -> Windows:
    """Every run of ``window`` words; an item of fewer words is one window."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    counts = words.counts()
    sizes = {}
    for size in np.unique(np.minimum(counts, window)[counts > 0]).tolist():
        some = (counts == size) if size < window else (counts >= window)
        begins = ranges(words.offsets[:-1][some], counts[some] - size + 1)
        hashes = hash_parts(words.hashes.copy(), begins, begins + size)
        order = np.argsort(hashes, kind="stable")
        sizes[size] = hashes[order], begins[order]
    return Windows(names, words.hashes, words.text_of_word(), sizes)


def _blocks(items: DataFrame, item_id: str, text: str, window: int, most: int) -> Iterator[Windows]:
    names: list[str] = []
    texts: list[str | None] = []
    size = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if row[1] is None:
            continue
        names.append("null" if row[0] is None else row[0])
        texts.append(row[1])
        size += len(row[1]) // 2 + 1  # a word takes two bytes at least
        if size >= most:
            yield item_windows(names, texts, window)
            names, texts, size = [], [], 0
    if names:
        yield item_windows(names, texts, window)


def find_windows(shard: Words, tests: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of the items stand in the texts: first word, number of words, and hash, by first word."""
    room = np.repeat(shard.offsets[1:], shard.counts()) - np.arange(len(shard.hashes))
    places, sizes, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size, (known, _) in tests.sizes.items():
        starts = np.flatnonzero(room >= size)
        if not len(starts):
            continue
        own = hash_parts(shard.hashes.copy(), starts, starts + size)
        found = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
        places.append(starts[found])
        sizes.append(np.full(len(places[-1]), size))
        hashes.append(own[found])
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return place[order], np.concatenate(sizes)[order], np.concatenate(hashes)[order]


def _covered(begins: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie inside a window."""
    edges = np.bincount(begins, minlength=count + 1) - np.bincount(begins + sizes, minlength=count + 1)
    return np.cumsum(edges)[:count] > 0


def _levels(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, up to ``longest``."""
    levels, width = [symbols], 1
    while 2 * width <= longest:
        rank = levels[-1]
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-width] = rank[width:] + 1
        levels.append(np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1])
        width *= 2
    return levels


def longest_match(text: np.ndarray, in_text: np.ndarray, items: np.ndarray, in_items: np.ndarray,
                  item_of_word: np.ndarray) -> tuple[int, int, int]:
    """The longest run of words that a text shares with an item: its length, its place in both.

    Only the words at ``in_text`` and ``in_items`` (both ascending) are compared.  Of several longest
    runs the first in the text counts, and of its places in the items the first.
    """
    n = len(in_text)
    places = np.concatenate([in_text, in_items])
    new = np.append(True, np.diff(places) != 1)
    new[n] = True
    new[n + 1:] |= np.diff(item_of_word[in_items]) != 0
    # A symbol that occurs nowhere else ends each unbroken piece.
    at = np.arange(len(places)) + np.cumsum(new) - 1
    symbols = np.arange(at[-1] + 2) + len(places)
    symbols[at] = np.unique(np.concatenate([text[in_text], items[in_items]]), return_inverse=True)[1]
    symbols = np.unique(symbols, return_inverse=True)[1]
    pieces = np.diff(np.append(np.flatnonzero(new), len(places)))
    levels = _levels(symbols, 2 * int(pieces.max()))

    own, tests = at[:n], at[n:]
    array = own[np.argsort(levels[-1][own], kind="stable")]
    spot = np.searchsorted(levels[-1][array], levels[-1][tests])
    length = np.zeros(len(tests), np.int64)
    for neighbour in (array[np.maximum(spot - 1, 0)], array[np.minimum(spot, n - 1)]):
        same = np.zeros(len(tests), np.int64)
        for k in reversed(range(len(levels))):
            a, b = neighbour + same, tests + same
            same += (levels[k][a] == levels[k][b]).astype(np.int64) << k
        length = np.maximum(length, same)
    most = int(length.max())
    # Two overlapping runs of a power of two identify a run of any length.
    k = most.bit_length() - 1
    run = lambda x: levels[k][x] * len(symbols) + levels[k][np.minimum(x + most - (1 << k), len(symbols) - 1)]
    best = np.flatnonzero(length == most)
    wanted, runs = run(tests[best]), run(own)
    first = int(np.flatnonzero(np.isin(runs, wanted))[0])
    return most, int(in_text[first]), int(in_items[best[np.flatnonzero(wanted == runs[first])[0]]])


def _met(tests: Windows, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Item words, ascending, inside the windows that have these sizes and hashes."""
    covered = []
    for size in np.unique(sizes).tolist():
        known, begins = tests.sizes[size]
        own = np.unique(hashes[sizes == size])
        low = np.searchsorted(known, own, "left")
        begins = np.sort(begins[ranges(low, np.searchsorted(known, own, "right") - low)])
        # Each window adds the words that the one before it has not.
        fresh = np.minimum(np.diff(begins, prepend=begins[0] - size), size)
        covered.append(ranges(begins + size - fresh, fresh))
    return np.unique(np.concatenate(covered))


def _annotate(tests: Windows):
    """Per text: word count, a bit for each word inside a match, the items met and the longest match."""
    def compute(texts: pa.Array, masks=None, known=None, longest=None, starts=None, names=None) -> list[pa.Array]:
        shard = split_words(texts, ALPHANUMERIC)
        counts = shard.counts()
        place, sizes, hashes = find_windows(shard, tests)
        covered = _covered(place, sizes, len(shard.hashes))
        bounds = np.searchsorted(place, shard.offsets)

        hits, out_mask, out_items, out_longest, out_start, out_item = [], [], [], [], [], []
        before = [x.to_pylist() if x is not None else [None] * len(texts)
                  for x in (masks, known, longest, starts, names)]
        for i, (mask, items, most, start, name) in enumerate(zip(*before)):
            a, b = bounds[i], bounds[i + 1]
            items = set(items or ())
            most = most or 0
            if b > a:
                own = slice(shard.offsets[i], shard.offsets[i + 1])
                bits = np.packbits(covered[own])
                in_items = _met(tests, sizes[a:b], hashes[a:b])
                items |= {tests.names[k] for k in np.unique(tests.items[in_items])}
                length, first, word = longest_match(shard.hashes[own], np.flatnonzero(covered[own]),
                                                    tests.words, in_items, tests.items)
                if length > most:
                    most, start, name = length, first, tests.names[tests.items[word]]
                if mask:
                    bits |= np.frombuffer(mask, np.uint8)
                mask = bits.tobytes()
            out_mask.append(mask or b"")
            hits.append(int(np.unpackbits(np.frombuffer(mask, np.uint8)).sum()) if mask else 0)
            out_items.append(sorted(items))
            out_longest.append(most)
            out_start.append(start)
            out_item.append(name)
        return [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(out_mask, pa.binary()),
                pa.array(out_items, pa.list_(pa.string())), pa.array(out_longest, pa.int64()), pa.array(out_start, pa.int64()), pa.array(out_item, pa.string())]
    return compute


def find_items(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each text shares with the evaluation items.

    A text matches where ``window`` consecutive words of an item stand in it in the same order; an
    item of fewer words must stand there whole.  New columns: ``n_words``; ``n_hit``, the words
    inside a match; ``hit_words``, a bit for each word from the first, set inside a match (empty when
    nothing matches); ``item_ids``, sorted; and length, first word and item of the longest match.

    Null and empty texts have no words and match nothing, as do null and empty items.  Repeated
    documents get a row each; repeated items count once by id.  A null item id is written ``null``.
    """
    result, uses = docs, ()
    for tests in _blocks(items, item_id, item_text, window, block_words):
        result = add_columns(result, text, FOUND, _annotate(tests), uses)
        uses = ("hit_words", "item_ids", "longest_words", "longest_start", "longest_item")
    if not uses:
        result = add_columns(docs, text, FOUND, _annotate(item_windows([], [], window)))
    return result
