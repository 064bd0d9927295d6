"""Listening analytics: repeated rows of the log count once."""

from __future__ import annotations

from dimforge.plans import activity


def test_only_needed_columns_are_moved_to_drop_repeated_rows(spark):
    # Rows made up for the test: the first two are equal, the others differ in one column or in which one is null.
    rows = [(1, "a", None, 0.0), (1, "a", None, -0.0), (1, None, "a", 0.0), (1, "a", "b", 0.0), (2, "a", None, 0.0)]
    log = spark.createDataFrame(rows, "n int, x string, y string, z double")
    found = activity.distinct_events(log, "n")
    assert sorted(r.n for r in found.collect()) == [1, 1, 1, 2] and log.distinct().count() == 4
    exchange = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert found.columns == ["n"] and "x#" not in exchange.split("\n")[0]
