"""Quality checks fail where they should; the quoted CSV round trip is lossless."""

from __future__ import annotations

import os
import tempfile

import pytest

from dimforge.operators import loads


def test_quoted_csv_round_trip(spark):
    # Made-up rows with commas, quotes, line breaks, accents, empty text and nulls.
    data = [('Say "hi", then go', "Zoë", 1, 2.5, ""), ("multi\nline", None, None, None, "7"),
            ("", "ÅÉÎ", 3, 0.0, None), ("  lead", "trail \t", 4, 1.0, "   "), ("\\N", "\\\\N", 5, 1.0, "N")]
    ddl = "a string, b string, n int, x double, u string"
    df = spark.createDataFrame(data, ddl)
    path = loads.write_csv_quoted(df, os.path.join(tempfile.mkdtemp(prefix="dimforge-csv-"), "out"))
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == '"a","b","n","x","u"'
    back = loads.read_csv_quoted(spark, path, ddl)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_reset_tables_are_empty_at_a_used_location(spark):
    location = tempfile.mkdtemp(prefix="dimforge-reset-")
    for _ in range(2):
        loads.reset_tables(spark, "reset_test", {"t": "x int"}, location)
        assert spark.table("reset_test.t").isEmpty()
        loads.load_fact(spark.createDataFrame([(1,), (2,)], "x int"), "reset_test.t")
        assert spark.table("reset_test.t").count() == 2
