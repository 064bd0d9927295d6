"""Licence notices and licence texts inside documents, through a suffix automaton of licence words.

The automaton holds every run of words of every licence text.  Streaming a document through it gives
the longest licence run that ends at each word.  Long runs that follow each other in the same licence
are chained into one span, and a span that covers enough of the licence names it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.licence_texts import LICENCES, PHRASES
from dimforge.llm.words import ALPHANUMERIC, add_columns, split_words

#: A run shorter than this is chance; runs further apart than GAP words are separate spans.
LONG, GAP = 5, 12
#: The part of a licence text that a span must cover.
COVERED = 0.6

FOUND = ("n_words long, phrases array<struct<label:string,start:long>>, "
         "licences array<struct<label:string,start:long,end:long,covered:double>>")


@dataclass
class Automaton:
    """A generalised suffix automaton; state 0 is the empty run."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])  # by text, where the run first ends in it

    def _state(self, length: int, link: int, steps: dict[int, int], ends: dict[int, int]) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        self.ends.append(ends)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, state: int) -> int:
        """The state for the run of ``at`` and ``word``, cut out of ``state`` if that holds longer runs too."""
        if self.lengths[state] == self.lengths[at] + 1:
            return state
        clone = self._state(self.lengths[at] + 1, self.links[state], dict(self.steps[state]), dict(self.ends[state]))
        self.links[state] = clone
        while at >= 0 and self.steps[at].get(word) == state:
            self.steps[at][word] = clone
            at = self.links[at]
        return clone

    def add(self, text: int, words: list[int]) -> int:
        """Add all runs of a text; the state of the whole text."""
        last = 0
        for position, word in enumerate(words):
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new = self._state(self.lengths[last] + 1, 0, {}, {})
                at = last
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.links[at]
                if at >= 0:
                    self.links[new] = self._split(at, word, self.steps[at][word])
                last = new
            self.ends[last].setdefault(text, position + 1)
        return last

    def finish(self) -> None:
        """Hand the places of longer runs down to the runs that they end with."""
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__, reverse=True):
            below = self.ends[self.links[state]]
            for text, end in self.ends[state].items():
                below[text] = min(end, below.get(text, end))

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield state, length


class Scanner:
    """Licence texts and phrases made ready for the tasks."""

    def __init__(self, licences: dict[str, str], phrases: dict[str, str]):
        self.labels, self.phrase_labels = list(licences), list(phrases.values())
        words = split_words(pa.array([*licences.values(), *phrases], pa.string()), ALPHANUMERIC)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        texts = [codes[a:b].tolist() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        size = len(self.vocabulary)
        self.pairs = np.zeros((size, size), bool)
        self.automaton = Automaton()
        self.sizes = [len(t) for t in texts]
        whole = []
        for i, text in enumerate(texts):
            whole.append(self.automaton.add(i, text))
            self.pairs[text[:-1], text[1:]] = True
        self.automaton.finish()
        # A phrase ends wherever its own state is the current one or one that the current one ends with.
        own = [self.automaton.add(i, t) for i, t in enumerate(texts)][len(licences):]
        below: dict[int, list[int]] = {}
        for phrase, state in enumerate(own):
            below.setdefault(state, []).append(phrase)
        self.phrases_at: list[list[tuple[int, int]]] = [[] for _ in self.automaton.links]
        for state in sorted(range(1, len(self.automaton.links)), key=self.automaton.lengths.__getitem__):
            self.phrases_at[state] = [(p, self.sizes[len(licences) + p]) for p in below.get(state, [])]
            self.phrases_at[state] += self.phrases_at[self.automaton.links[state]]
        self.shortest = min([LONG, *self.sizes[len(licences):]])

    def runs(self, hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all words, and the stretches in which each word follows the one before in some licence."""
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == hashes
        joined = np.zeros(len(hashes) + 1, bool)
        joined[1:-1] = known[1:] & known[:-1] & self.pairs[codes[:-1], codes[1:]]
        joined[last + 1] = False
        edges = np.flatnonzero(joined[1:] != joined[:-1])
        begins, ends = edges[::2], edges[1::2] + 1
        long = ends - begins >= self.shortest
        return codes, begins[long], ends[long]

    def scan(self, codes: list[int], start: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases (which, first word) and long runs (licence, first word, end, end in the licence)."""
        phrases, runs = [], []
        met = list(self.automaton.follow(codes))
        for i, (state, length) in enumerate(met):
            phrases += [(p, start + i + 1 - n) for p, n in self.phrases_at[state] if length >= n]
            if length >= LONG and (i + 1 == len(met) or met[i + 1][1] != length + 1):
                runs += [(t, start + i + 1 - length, start + i + 1, end)
                         for t, end in self.automaton.ends[state].items() if t < len(self.labels)]
        return phrases, runs

    def chain(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Spans (licence, first word, end, part covered) of runs that follow each other in text and licence."""
        spans: list[list[int]] = []
        for text, start, end, at in sorted(runs):
            span = spans[-1] if spans else None
            if span and span[0] == text and start - span[2] <= GAP and at > span[3] and end > span[2]:
                span[4] += min(end - max(start, span[2]), at - span[3])
                span[2], span[3] = end, at
            else:
                spans.append([text, start, end, at, end - start])
        return [(t, a, b, n / self.sizes[t]) for t, a, b, _, n in spans]


def _annotate(scanner: Scanner, covered: float):
    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC)
        phrases: list[list[dict]] = [[] for _ in range(len(texts))]
        licences: list[list[dict]] = [[] for _ in range(len(texts))]
        if len(words.hashes):
            counts = words.counts()
            codes, begins, ends = scanner.runs(words.hashes, words.offsets[1:][counts > 0] - 1)
            where = np.searchsorted(words.offsets, begins, "right") - 1
            runs: dict[int, list] = {}
            for text, a, b in zip(where.tolist(), begins.tolist(), ends.tolist()):
                places, long = scanner.scan(codes[a:b].tolist(), a - int(words.offsets[text]))
                phrases[text] += [{"label": scanner.phrase_labels[p], "start": s} for p, s in places]
                runs.setdefault(text, []).extend(long)
            for text, found in runs.items():
                licences[text] = [{"label": scanner.labels[t], "start": a, "end": b, "covered": min(1.0, c)}
                                  for t, a, b, c in scanner.chain(found) if c >= covered]
        place = pa.struct([("label", pa.string()), ("start", pa.int64())])
        span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
        return [pa.array(words.counts(), pa.int64()), pa.array(phrases, pa.list_(place)), pa.array(licences, pa.list_(span))]
    return compute


def find_licences(docs: DataFrame, *, text: str = "text", licences: dict[str, str] = LICENCES,
                  phrases: dict[str, str] = PHRASES, covered: float = COVERED) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``licences``.

    ``phrases`` lists every place where the words of a known phrase stand one after the other, with
    its label and first word.  ``licences`` lists the spans that cover at least ``covered`` of a
    licence text, with label, first word, end and the part covered.  ``licences`` maps labels to texts,
    ``phrases`` maps phrases to labels; both are sent to the tasks.  Null and empty texts have no words
    and hold nothing.  Input columns of these names are replaced.
    """
    return add_columns(docs, text, FOUND, _annotate(Scanner(licences, phrases), covered))
