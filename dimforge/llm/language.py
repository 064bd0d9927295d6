"""Language of whole texts by a byte convolutional network trained in numpy.

Filters of two, three and four bytes slide over windows of a fixed length.  The strongest answer of
each filter in a window goes to a softmax over the languages, and a text gets the mean over its
windows.  A filter's answer is a sum of one weight per byte and place, so the tasks look sums for
byte pairs up in a table instead of multiplying.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import add_columns, ranges, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
KINDS = 128
#: Labelled windows per language that a model is trained on.
TRAINING_WINDOWS = 600
UNDETERMINED = "und"


def _kinds() -> np.ndarray:
    """128 kinds of bytes: 0 pads, letters fold case, digits are one kind, and so are other signs."""
    table = np.zeros(256, np.int64)
    table[:128] = 1
    table[ord("0"):ord("9") + 1] = 2
    table[[9, 10, 11, 12, 13, 32]] = 3
    for k in range(26):
        table[[65 + k, 97 + k]] = 4 + k
    table[0x80:0xC0] = 30 + np.arange(64)
    table[0xC0:] = 94 + np.arange(64) % 34
    return table


_KINDS = _kinds()


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte kinds of every text in windows, the last one padded, and the windows of each text."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    first = np.cumsum(counts) - counts
    out = np.zeros((int(counts.sum()), WINDOW), np.int64)
    out.reshape(-1)[ranges(first * WINDOW, sizes)] = _KINDS[data]
    return out, counts


@dataclass
class Model:
    """Filter weights by width, place, byte kind and filter; then the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Filter sums for neighbouring bytes: of a pair, then of what is left of the width."""
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, FILTERS).astype(np.float32)
        f = self.filters
        return {2: [pair(f[2][0], f[2][1])], 3: [pair(f[3][0], f[3][1]), f[3][2].astype(np.float32)],
                4: [pair(f[4][0], f[4][1]), pair(f[4][2], f[4][3])]}

    def predict(self, kinds: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Probability of each language for each window."""
        pairs = kinds[:, :-1] * KINDS + kinds[:, 1:]
        pooled = [tables[2][0][pairs].max(1),
                  (tables[3][0][pairs[:, :-1]] + tables[3][1][kinds[:, 2:]]).max(1),
                  (tables[4][0][pairs[:, :-2]] + tables[4][1][pairs[:, 2:]]).max(1)]
        return softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.weights + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 30, batch: int = 64, rate: float = 0.01) -> Model:
    """Fit a model to the first window of each text by gradient steps with momentum per weight."""
    languages = sorted(set(labels))
    kinds, counts = windows(pa.array(texts, pa.string()))
    kinds = kinds[(np.cumsum(counts) - counts)[counts > 0]]
    target = np.array([languages.index(x) for x, n in zip(labels, counts) if n])
    random = np.random.default_rng(7)
    parts = {w: random.normal(0, 0.3, (w, KINDS, FILTERS)) for w in WIDTHS}
    parts["weights"] = random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages)))
    parts["bias"] = np.zeros(len(languages))
    speed = {k: np.zeros_like(v) for k, v in parts.items()}
    size = {k: np.zeros_like(v) for k, v in parts.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(kinds))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x, n = kinds[rows], len(rows)
            pooled, places = [], []
            for w in WIDTHS:
                answer = sum(parts[w][k][x[:, k:WINDOW - w + 1 + k]] for k in range(w))
                places.append(answer.argmax(1))
                pooled.append(answer.max(1))
            features = np.maximum(np.concatenate(pooled, 1), 0)
            error = softmax(features @ parts["weights"] + parts["bias"])
            error[np.arange(n), target[rows]] -= 1
            error /= n
            slopes = {"weights": features.T @ error, "bias": error.sum(0)}
            back = (error @ parts["weights"].T) * (features > 0)
            for j, w in enumerate(WIDTHS):
                slopes[w] = np.zeros_like(parts[w])
                own = back[:, j * FILTERS:(j + 1) * FILTERS]
                for k in range(w):
                    seen = np.take_along_axis(x, places[j] + k, 1)
                    np.add.at(slopes[w][k], (seen, np.arange(FILTERS)[None, :]), own)
            step += 1
            for name, slope in slopes.items():
                speed[name] = 0.9 * speed[name] + 0.1 * slope
                size[name] = 0.999 * size[name] + 0.001 * slope**2
                parts[name] -= (rate * speed[name] / (1 - 0.9**step)
                                / (np.sqrt(size[name] / (1 - 0.999**step)) + 1e-8))
    return Model(languages, {w: parts[w] for w in WIDTHS}, parts["weights"], parts["bias"])


def fit(docs: DataFrame, usable: Column, *, text: str = "text", lang: str = "lang",
        per_language: int = TRAINING_WINDOWS) -> Model | None:
    """Train on labelled documents where ``usable`` holds; None if there are none.

    Each language gives at most ``per_language`` documents, spread by a hash of the text, and of each
    one a window from a place that the hash picks.  That bounds what reaches the driver.
    """
    mark = F.xxhash64(text)
    at = F.pmod(mark, F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1).cast("int") + 1
    labelled = docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample = (labelled.select(F.col(lang).alias("lang"), mark.alias("mark"), F.substring(text, at, F.lit(WINDOW)).alias("part"))
              .groupBy("lang", F.pmod(F.xxhash64("mark"), F.lit(per_language)).alias("slot"))
              .agg(F.min(F.struct("mark", "part")).part.alias("part")))
    rows = sorted((r["lang"], r["part"]) for r in sample.collect())
    return train([r[1] for r in rows], [r[0] for r in rows]) if rows else None


def _score(model: Model | None) -> Callable[[pa.Array], list[pa.Array]]:
    tables = model.tables() if model else {}

    def compute(texts: pa.Array) -> list[pa.Array]:
        names: list[str] = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        if model:
            kinds, counts = windows(texts)
            letters = ((kinds >= 4) & (kinds < 30)).sum(1)
            beyond = (kinds >= 30).sum(1)
            chance = np.concatenate([model.predict(kinds[i:i + 128], tables) for i in range(0, len(kinds), 128)]
                                    or [np.zeros((0, len(model.languages)))])
            weight = letters + beyond + 1e-6
            total = np.zeros((len(chance) + 1, len(model.languages) + 3))
            np.cumsum(np.column_stack([chance * weight[:, None], weight, letters, beyond]), 0, out=total[1:])
            end = np.cumsum(counts)
            sums = total[end] - total[end - counts]
            for i in np.flatnonzero(counts).tolist():
                if sums[i, -2] > 0.5 or sums[i, -1] > 0.5 and any(map(str.isalpha, texts[i].as_py())):
                    best = int(sums[i, :-3].argmax())
                    names[i], scores[i] = model.languages[best], min(1.0, sums[i, best] / sums[i, -3])
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
    return compute


def with_language(docs: DataFrame, model: Model | None, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the text alone.

    Every window of the text counts, weighted by its letters.  Texts that are null or have no letter
    are ``und`` with score 0, as is everything if there was nothing to learn from.  Input columns of
    these names are replaced.
    """
    return add_columns(docs, text, "lang_pred string, score double", _score(model))
