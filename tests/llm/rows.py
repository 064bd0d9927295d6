"""Small made-up texts and plain re-implementations that the tests compare with."""

from __future__ import annotations

import random
import re

LOWER = {c: c + 32 for c in range(65, 91)}
UPPER = {b: a for a, b in LOWER.items()}
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, pattern: re.Pattern = ALPHANUMERIC) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


def sentence(seed: int, count: int) -> str:
    """Made-up words that no other seed repeats in the same order."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeéßñ") for _ in range(r.randint(2, 7))) for _ in range(count))


def documents() -> list[tuple[int | None, str | None]]:
    """Clean texts, exact and near copies, shared passages, and odd rows."""
    base, passage = sentence(1, 120), sentence(2, 60)
    near = base.split()
    near[60] = "changed"
    rows = [(10, base), (4, base), (7, " ".join(near)), (11, sentence(3, 80) + " " + passage),
            (12, passage.translate(UPPER) + ", " + sentence(4, 40)), (13, sentence(5, 300)),
            (14, None), (15, ""), (16, " \n\t "), (17, "one"), (18, "one"), (19, "!?"), (20, "x" * 200_000),
            (21, sentence(6, 30_000)), (13, sentence(5, 300)), (13, "another text under a known id"), (None, sentence(7, 70))]
    return rows
