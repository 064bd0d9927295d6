"""Songs that share listening sessions."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pyarrow as pa

from dimforge.plans import activity


def test_partners_are_counted_over_batches():
    batch = lambda *rows: pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], names=["one", "others"])
    batches = [batch((1, [1, 2, 3]), (2, [1, 2])), batch((2, [2, 3, 5])), batch((2, [2, 3]), (4, [4]))]
    found = [tuple(r.values()) for b in activity._top_partners(2)(batches) for r in b.to_pylist()]
    assert found == [(1, 1, 2, 1), (1, 2, 3, 1), (2, 1, 3, 2), (2, 2, 1, 1)]


def test_long_sessions_count_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(activity, "SESSION_BLOCK", 3)
    monkeypatch.setattr(activity, "PAIRS_PER_TASK", 20)
    sessions = {s: {(f"s{i * s % 11}", f"a{i % 2}") for i in range(size)} for s, size in ((1, 14), (2, 9), (3, 2), (4, 1))}
    log = spark.createDataFrame([("NextSong", s, *one) for s, songs in sessions.items() for one in songs for _ in range(2)],
                                "page string, sessionId int, song string, artist string")
    shared = Counter(pair for songs in sessions.values() for pair in permutations(songs, 2))
    want = set()
    for one in {a for a, _ in shared}:
        partners = sorted((-n, b) for (a, b), n in shared.items() if a == one)[:4]
        want |= {(*one, rank, *other, -n) for rank, (n, other) in enumerate(partners, 1)}
    found = [tuple(r) for r in activity.songs_played_together(log, 4).collect()]
    assert set(found) == want and len(found) == len(want)
