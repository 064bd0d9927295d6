"""Jobs that load a warehouse give the same result when they run again at the same location."""

from __future__ import annotations

import pytest

from dimforge.jobs import music
from dimforge.session import run_folder


@pytest.mark.parametrize("job", ["music_warehouse_load", "dimension_load_modes", "songplays_load_append"])
def test_second_run_equals_the_first(spark, odd_dir, job):
    location = run_folder(spark, "test")
    runs = []
    for _ in range(2):
        got = getattr(music, job)(spark, odd_dir, location=location)
        columns = [c for c in got.columns if c != "songplay_id"]
        runs.append(sorted(map(str, got.select(*columns).collect())))
    assert runs[0] and runs[0] == runs[1]
