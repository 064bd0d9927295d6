"""Byte-level byte-pair encoding: pre-tokens of whole texts found a batch at a time, merges by heap.

The pre-tokens are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found through character classes instead of a regular expression, so that only the distinct ones
of a batch are encoded.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from dimforge.llm.words import hash_parts, mix, ranges, text_bytes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Distinct pre-tokens that a worker remembers; it starts afresh beyond that, with the same results.
REMEMBERED = 1_000_000


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


@dataclass
class Pretokens:
    """Pre-tokens ``codes[starts[i]:ends[i]]``; those of text ``t`` lie between ``offsets[t]`` and ``offsets[t + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_pretokens(texts: pa.Array) -> Pretokens:
    """Cut every text into pre-tokens."""
    data, byte_offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(codes)
    if not n:
        none = np.zeros(0, np.int64)
        return Pretokens(codes, none, none, np.zeros(len(byte_offsets), np.int64))
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    offsets = before[byte_offsets]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]

    kind = _classes()[codes]
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start[first] = True
    after_space = np.zeros(n, bool)
    after_space[1:] = kind[:-1] == SPACE
    after_space[first] = False
    # The last white space before something else stands alone, or leads it if it is a blank.
    led = np.flatnonzero(after_space & (kind != SPACE))
    start[led - 1] = True
    start[led[codes[led - 1] == 32]] = False
    _cut_contractions(codes, kind, start, offsets)

    starts = np.flatnonzero(start)
    return Pretokens(codes, starts, np.append(starts[1:], n), np.searchsorted(starts, offsets))


def _cut_contractions(codes: np.ndarray, kind: np.ndarray, start: np.ndarray, offsets: np.ndarray) -> None:
    """``'s 't 'm 'd 're 've 'll`` are pre-tokens of their own where a pre-token starts with the apostrophe."""
    quotes = np.flatnonzero(start & (codes == 39))
    ends = offsets[np.searchsorted(offsets, quotes, "right")]
    for at, end in zip(quotes.tolist(), ends.tolist()):
        tail = "".join(map(chr, codes[at + 1:min(at + 3, end)].tolist()))
        length = 2 if tail in ("re", "ve", "ll") else 1 if tail[:1] in ("s", "t", "m", "d") and tail else 0
        if length:
            start[at + 1] = False
            if at + 1 + length < end:
                start[at + 1 + length] = True


def _byte_names() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class ByteBpe:
    """A byte-level vocabulary and its merges, as the tokenizers library stores them."""

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids -> rank, id of the joined symbol
    special: dict[str, int]
    bytes_to_ids: list[int]
    counts: dict[int, int] = field(default_factory=dict)
    encoded: dict[int, bytes] = field(default_factory=dict)

    def count(self, piece: bytes) -> int:
        """Tokens of one pre-token: its bytes, less one for each merge.

        A heap yields the adjacent pair of the lowest rank, the leftmost of several; a linked list
        holds the symbols that are left.  Pairs that a merge has broken are skipped when they come up.
        """
        n = len(piece)
        if n < 2:
            return n
        merges = self.merges
        symbols = [self.bytes_to_ids[b] for b in piece]
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(heap)
        left = n
        while heap:
            rank, i = heapq.heappop(heap)
            j = following[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = merges.get((symbols[i], symbols[j]))
            if not found or found[0] != rank:
                continue
            left -= 1
            symbols[i], symbols[j] = found[1], -1
            k = following[i] = following[j]
            if k < n:
                previous[k] = i
                if found := merges.get((symbols[i], symbols[k])):
                    heapq.heappush(heap, (found[0], i))
            h = previous[i]
            if h >= 0 and (found := merges.get((symbols[h], symbols[i]))):
                heapq.heappush(heap, (found[0], h))
        return left


@cache
def load_byte_bpe(definition: str) -> ByteBpe:
    """Read a tokenizer definition; one whose results this module could not match is refused."""
    parts = json.loads(definition)
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or parts.get("normalizer") or model.get("type") != "BPE" or model.get("ignore_merges")
            or model.get("dropout") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
        raise ValueError("only plain byte-level BPE definitions are supported")
    names, vocab = _byte_names(), model["vocab"]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    as_bytes = lambda token: bytes(names[c] for c in token)
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
    ids = {as_bytes(t): i for t, i in vocab.items() if t not in special}
    return ByteBpe(ids, merges, special, [ids[bytes([b])] for b in range(256)])


def _distinct(tokens: Pretokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pre-token the number of its kind; for each kind its hash and one pre-token."""
    hashes = hash_parts(mix(tokens.codes.astype(np.uint64) + np.uint64(1)), tokens.starts, tokens.ends)
    kind, kinds = pd.factorize(hashes)
    example = np.empty(len(kinds), np.int64)
    example[kind[::-1]] = np.arange(len(kind))[::-1]
    return kind, kinds, example


def _look_up(tokens: Pretokens, memory: dict, make: Callable[[bytes], object]) -> tuple[np.ndarray, list]:
    """The value of each kind of pre-token, made only for those not remembered."""
    kind, kinds, example = _distinct(tokens)
    if len(memory) > REMEMBERED:
        memory.clear()
    keys = kinds.tolist()
    values = list(map(memory.get, keys))
    for k, value in enumerate(values):
        if value is None:
            at = example[k]
            piece = tokens.codes[tokens.starts[at]:tokens.ends[at]].tobytes().decode("utf-32-le").encode()
            values[k] = memory[keys[k]] = make(piece)
    return kind, values


def _special_parts(texts: pa.Array, bpe: ByteBpe) -> dict[int, list[str]]:
    """The texts that hold a special token's string, cut around it; odd parts are those strings."""
    data, offsets = text_bytes(texts)
    if not any(data.tobytes().find(s.encode()) >= 0 for s in bpe.special):
        return {}
    pattern = re.compile("(" + "|".join(map(re.escape, sorted(bpe.special, key=len, reverse=True))) + ")")
    cut = ((i, pattern.split(t)) for i, t in enumerate(texts.to_pylist()) if t)
    return {i: parts for i, parts in cut if len(parts) > 1}


def count_tokens(texts: pa.Array, definition: str) -> np.ndarray:
    """Tokens of every text; a special token's string counts as that token, and null as no text."""
    bpe = load_byte_bpe(definition)
    tokens = split_pretokens(texts)
    counts = np.zeros(len(texts), np.int64)
    if len(tokens.starts):
        kind, values = _look_up(tokens, bpe.counts, bpe.count)
        total = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[kind])])
        counts = total[tokens.offsets[1:]] - total[tokens.offsets[:-1]]
    for i, parts in _special_parts(texts, bpe).items():
        counts[i] = len(parts) // 2 + sum(count_tokens(pa.array(parts[::2], pa.string()), definition).tolist())
    return counts


@cache
def _encoder(definition: str) -> Callable[[bytes], bytes]:
    import tiktoken

    ids = load_byte_bpe(definition).ids
    whole = tiktoken.Encoding("pre-token", pat_str=r"[\s\S]+", mergeable_ranks=ids, special_tokens={})
    return lambda piece: np.array(whole.encode_ordinary(piece.decode()), np.uint32).tobytes()


def encode(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text in one array, and where each text begins and ends in it."""
    bpe = load_byte_bpe(definition)
    tokens = split_pretokens(texts)
    offsets, flat = np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
    if len(tokens.starts):
        kind, values = _look_up(tokens, bpe.encoded, _encoder(definition))
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        each = sizes[kind]
        flat = np.frombuffer(b"".join(values), np.uint32)[ranges((np.cumsum(sizes) - sizes)[kind], each)]
        offsets = np.concatenate([[0], np.cumsum(each)])[tokens.offsets]
    cut = _special_parts(texts, bpe)
    if cut:
        rows = np.split(flat, offsets[1:-1])
        for i, parts in cut.items():
            ids, ends = encode(pa.array(parts[::2], pa.string()), definition)
            plain = np.split(ids, ends[1:-1])
            special = [np.array([bpe.special[s]], np.uint32) for s in parts[1::2]]
            rows[i] = np.concatenate([x for pair in zip(plain, [*special, plain[0][:0]]) for x in pair])
        flat, offsets = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    return flat, offsets
