"""Every job with a reference SQL file returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from dimforge.jobs import reports
from dimforge.plans import sql as reference_sql
from tests.compare import assert_same, duck

# Columns whose values are free by definition (generated ids).
FREE_COLUMNS = {"songplays_matched": ("songplay_id",)}

JOBS = {name: getattr(reports, name) for name in reference_sql.available() if hasattr(reports, name)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = JOBS[name](spark, folder)
    assert_same(df, duck(folder), reference_sql.load(name), ignore=FREE_COLUMNS.get(name, ()))
