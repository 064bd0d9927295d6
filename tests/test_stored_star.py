"""The stored star: loads by file, by month and as a whole, erasure and merging of small files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from dimforge.plans import music
from dimforge.session import read_table


def bag(df, but=()):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in but]).collect()), key=str)


@pytest.fixture
def inputs(spark, odd_dir):
    return read_table(spark, odd_dir, "play_log"), read_table(spark, odd_dir, "song_records")


def few_files(df, n=4):
    files = sorted({r[0] for r in df.select("source_file").collect()})[:n]
    return df.where(F.col("source_file").isin(files)), files


def test_plays_are_numbered_without_columns_that_follow_from_others(inputs):
    rows = music.songplays_lookup_rows(music.plays(inputs[0]), music.first_songs(inputs[1]), music.first_artists(inputs[1]))
    assert not {"start_time", "session_id"} & set(rows.columns)
    assert music.number_plays(rows).columns == music.FACT_COLUMNS
