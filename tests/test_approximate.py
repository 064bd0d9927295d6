"""Approximate reports against exact brute-force answers computed from the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dimforge.jobs import reports
from dimforge.session import read_table


def test_listener_estimates_within_five_percent(spark, odd_dir):
    log = read_table(spark, odd_dir, "play_log")
    exact = (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
                .groupBy("song", "artist").agg(F.count_distinct("userId").alias("exact")))
    est = reports.approx_listeners_per_song(spark, odd_dir)
    cond = exact["song"].eqNullSafe(est["song"]) & exact["artist"].eqNullSafe(est["artist"])
    joined = exact.join(est, cond, "full").select("exact", "listeners").collect()
    assert joined and all(r["exact"] is not None and r["listeners"] is not None for r in joined)
    assert all(abs(r["listeners"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_stay_quantiles_rank_within_one_percent(spark, odd_dir):
    rows = read_table(spark, odd_dir, "arrivals").distinct().select("i94visa", "arrdate", "depdate").collect()
    stays = {}
    for v, a, d in rows:
        if a is not None and d is not None and d >= a:
            stays.setdefault(None if v is None else int(v), []).append(d - a)
    got = {r["visa"]: r for r in reports.approx_stay_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(stays)
    for visa, values in stays.items():
        values.sort()
        n = len(values)
        assert got[visa]["records"] == n
        for q, col in ((0.5, "p50_stay"), (0.9, "p90_stay")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[visa][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (visa, q)
