"""Byte-level BPE token ids of whole texts, and texts back from their ids.

A pre-token that is in the vocabulary is one token.  A minimal perfect hash finds it: every entry of
the vocabulary has a slot of its own in a table without gaps, and a text is looked up a batch at a
time.  What is not there is merged byte by byte: a heap yields the adjacent pair of the lowest rank,
a linked list holds the parts that are left.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dimforge.llm.byte_bpe import Pretokens, split_pretokens
from dimforge.llm.words import add_columns, hash_parts, mix, ranges

#: Merged pre-tokens that a worker remembers; it starts afresh beyond that, with the same results.
REMEMBERED = 500_000
#: Ids that are decoded at once; one longer list is decoded alone and whole.
SLICE_IDS = 1 << 18
#: Vocabulary entries for each displacement of the perfect hash, and displacements tried at once.
BUCKET, TRIES = 4, 256


def _slots(keys: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + shifts * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """A table with exactly one slot for each of a fixed set of 64-bit keys.

    Keys are dealt into buckets.  Each bucket has a shift that sends its keys to slots of their own;
    a bucket of one key names its slot outright, as a negative number.
    """

    shifts: np.ndarray
    keys: np.ndarray    # the key of each slot
    values: np.ndarray  # and its value

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> PerfectHash:
        size = len(keys)
        if len(np.unique(keys)) != size:
            raise ValueError("keys must differ")
        shifts = np.zeros(max(1, size // BUCKET), np.int64)
        bucket = (keys % np.uint64(len(shifts))).astype(np.int64)
        members = np.argsort(bucket, kind="stable")
        begins = np.searchsorted(bucket[members], np.arange(len(shifts) + 1))
        sizes, slot = np.diff(begins), np.full(size, -1)
        free = np.ones(size, bool)
        for b in np.argsort(-sizes, kind="stable").tolist():
            rows = members[begins[b]:begins[b + 1]]
            if len(rows) < 2:
                break
            first = 1
            while True:
                tried = np.arange(first, first + TRIES, dtype=np.uint64)
                places = np.sort(_slots(keys[rows][None, :], tried[:, None], size), axis=1)
                good = free[places].all(1) & (places[:, 1:] != places[:, :-1]).all(1)
                if good.any():
                    shifts[b] = first + int(good.argmax())
                    slot[rows] = _slots(keys[rows], np.uint64(shifts[b]), size)
                    free[slot[rows]] = False
                    break
                first += TRIES
        alone = members[begins[:-1][sizes == 1]]
        slot[alone] = np.flatnonzero(free)
        shifts[bucket[alone]] = -slot[alone] - 1
        table = np.empty(size, np.int64)
        table[slot] = np.arange(size)
        return cls(shifts, keys[table], values[table])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1 where it is none of the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        shift = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        slot = np.where(shift < 0, -shift - 1, _slots(keys, np.maximum(shift, 0).astype(np.uint64), len(self.keys)))
        return np.where(self.keys[slot] == keys, self.values[slot], -1)


def _flat(parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All parts in one array of bytes, and where each begins and ends."""
    parts = list(parts)
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _code_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_parts(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends)


@dataclass
class Vocabulary:
    """Tokens by rank, which is also their id."""

    ranks: dict[bytes, int]
    whole: PerfectHash           # tokens that can be a whole pre-token, by the hash of their characters
    content: tuple[np.ndarray, np.ndarray]  # the bytes of each id
    stand_ins: dict[int, str]    # characters whose class this Python does not know, and others of that class
    merged: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        self.unknown = np.zeros(0x110000, bool)
        self.unknown[list(self.stand_ins)] = True

    def merge(self, piece: bytes) -> np.ndarray:
        """Ids of a pre-token that is no token itself."""
        n, ranks = len(piece), self.ranks
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(n + 1)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = following[i]
            # A pair that a merge has changed since comes up with its old end.
            if gone[i] or j >= n or following[j] != end:
                continue
            gone[j] = 1
            following[i] = end
            if end < n:
                previous[end] = i
                if (rank := ranks.get(piece[i:following[end]])) is not None:
                    heapq.heappush(heap, (rank, i, following[end]))
            h = previous[i]
            if h >= 0 and (rank := ranks.get(piece[h:end])) is not None:
                heapq.heappush(heap, (rank, h, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:following[i]]])
            i = following[i]
        return np.array(ids, np.int32)

    def split(self, texts: pa.Array) -> Pretokens:
        tokens = split_pretokens(texts)
        if self.unknown[tokens.codes].any():
            known = pa.array([t and t.translate(self.stand_ins) for t in texts.to_pylist()], pa.string())
            tokens = replace(split_pretokens(known), codes=tokens.codes)
        return tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins and ends among them."""
        tokens = self.split(texts)
        if not len(tokens.starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        hashes = _code_hashes(tokens.codes, tokens.starts, tokens.ends)
        found = self.whole.find(hashes)
        missed = np.flatnonzero(found < 0)
        if not len(missed):
            return found.astype(np.int32), tokens.offsets
        kind, pieces = self._merged(tokens, hashes, missed)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        each = np.ones(len(found), np.int64)
        each[missed] = sizes[kind]
        ends = np.concatenate([[0], np.cumsum(each)])
        ids = np.empty(ends[-1], np.int32)
        ids[ends[:-1]] = found
        ids[ranges(ends[missed], sizes[kind])] = np.concatenate(pieces)[ranges((np.cumsum(sizes) - sizes)[kind], sizes[kind])]
        return ids, ends[tokens.offsets]

    def _merged(self, tokens: Pretokens, hashes: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each missed pre-token the number of its kind, and the ids of each kind."""
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        kind, kinds = pd.factorize(hashes[missed])
        example = np.empty(len(kinds), np.int64)
        example[kind] = missed
        pieces = []
        for name, at in zip(kinds.tolist(), example.tolist()):
            ids = self.merged.get(name)
            if ids is None:
                piece = tokens.codes[tokens.starts[at]:tokens.ends[at]].tobytes().decode("utf-32-le").encode()
                ids = self.merged[name] = self.merge(piece)
            pieces.append(ids)
        return kind, pieces

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's bytes begin and end."""
        data, offsets = self.content
        if len(ids) and (ids.min() < 0 or ids.max() >= len(offsets) - 1):
            raise ValueError("an id is outside the vocabulary")
        sizes = np.diff(offsets)[ids]
        return data[ranges(offsets[:-1][ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])


def _stand_ins() -> dict[int, str]:
    """Letters and numbers that the tokenizer's edition of Unicode and this Python's see differently."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    alphabet = {bytes([b]): b for b in range(256)}
    there = {}
    for kind, pattern in (("L", r"\p{L}+"), ("N", r"\p{N}+")):
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=alphabet, special_tokens={})
        there |= dict.fromkeys(bytes(matches.encode_ordinary(every)).decode(), kind)
    here = {c: kind for c in every if (kind := unicodedata.category(c)[0]) in "LN"}
    return {ord(c): {"L": "a", "N": "1", None: "!"}[there.get(c)] for c in there.keys() | here.keys() if there.get(c) != here.get(c)}


@cache
def load_vocabulary(ranks: str) -> Vocabulary:
    """Read a rank file: on each line a token in base 64 and its rank.  Ranks run from 0 without a gap."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}
    by_rank = sorted(tokens, key=tokens.get)
    if [tokens[t] for t in by_rank] != list(range(len(by_rank))) or any(bytes([b]) not in tokens for b in range(256)):
        raise ValueError("ranks must run from 0 without a gap and include every single byte")
    texts, values = [], []
    for rank, token in enumerate(by_rank):
        try:
            texts.append(token.decode())
            values.append(rank)
        except UnicodeDecodeError:  # part of a character: never a whole pre-token
            continue
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    whole = PerfectHash.build(_code_hashes(codes, np.concatenate([[0], ends[:-1]]), ends), np.array(values))
    return Vocabulary(tokens, whole, _flat(by_rank), _stand_ins())


def _shared(df: DataFrame, ranks: str) -> Callable[[], Vocabulary]:
    """The vocabulary inside tasks.  It has the fixed size of its file and is built once, not by every worker."""
    sent = df.sparkSession.sparkContext.broadcast(load_vocabulary(ranks))
    return lambda: sent.value


def with_token_ids(docs: DataFrame, ranks: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    ``ranks`` is the content of the vocabulary's rank file.  There are no special tokens: their
    strings are ordinary text.  Null and empty texts have no ids.  Repeated rows each get theirs.  An
    input column named ``token_ids``, in any case, is replaced.
    """
    vocabulary = _shared(docs, ranks)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = vocabulary().encode(texts)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
    return add_columns(docs, text, "token_ids array<int>", compute)


def with_decoded(rows: DataFrame, ranks: str, *, ids: str = "token_ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the ids in a column stand for.

    Ids cut out of a text can begin or end inside a character, hence bytes and not text.  Null and
    empty lists give no bytes; a null id or one outside the vocabulary is an error.  An input column
    named ``decoded``, in any case, is replaced.
    """
    vocabulary = _shared(rows, ranks)
    kept = [f for f in rows.schema.fields if f.name.lower() != "decoded"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids).fill_null([])
            counts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            row = 0
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(counts, counts[row] + SLICE_IDS, "right")) - 1)
                part = lists[row:stop].flatten()
                if part.null_count:
                    raise ValueError("an id is null")
                data, ends = vocabulary().spell(part.to_numpy())
                ends = ends[counts[row:stop + 1] - counts[row]].astype(np.int32)
                made = pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                columns = [batch.column(f.name)[row:stop] for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, made], names=[*(f.name for f in kept), "decoded"])
                row = stop
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))
