"""The music-listening star: one play fact and four dimensions.

Inputs are the activity log (one row per app event, ``ts`` in epoch
milliseconds, ``userId`` as text) and song metadata records.  A *play* is a log
row whose ``page`` is exactly ``NextSong``.  Each builder is a pure
``DataFrame -> DataFrame`` function; writing and load rules live in
``dimforge.operators.loads`` and the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import (
    blank_to_null, calendar_parts, from_epoch_millis, from_epoch_whole_seconds, hash_key,
    truncate_to_second, truncate_to_width, user_id,
)
from dimforge.operators.relational import first_per_key, join_inner_multi, join_left_multi, sequence_id

PLAY_PAGE = "NextSong"

# Order that makes log events of one user or session total: time, then session, then item.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]

# Columns of every version of the play fact, in table order.
FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Log columns and their staged names, in the log's order.
STAGED_EVENT_NAMES = {
    "artist": "artist", "auth": "auth", "firstName": "first_name", "gender": "gender",
    "itemInSession": "item_in_session", "lastName": "last_name", "length": "length",
    "level": "level", "location": "location", "method": "method", "page": "page",
    "registration": "registration", "sessionId": "session_id", "song": "song",
    "status": "status", "ts": "ts", "userAgent": "user_agent", "userId": "user_id",
}

# Widest text a staged column holds.
STAGE_TEXT_WIDTH = 256


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def stage_events(log: DataFrame, width: int = STAGE_TEXT_WIDTH) -> DataFrame:
    """Typed staging copy of the log, as a bulk copy by column name loads it.

    Text that is empty or only white space becomes null and is cut to
    ``width`` characters; ``user_id`` becomes an integer; ``start_time`` is the
    millisecond timestamp of ``ts``.
    """
    text = {f.name for f in log.schema.fields if f.dataType.typeName() == "string"}
    cols = []
    for source, name in STAGED_EVENT_NAMES.items():
        c = F.col(source)
        if source == "userId":
            c = user_id(blank_to_null(c))
        elif source in text:
            c = truncate_to_width(blank_to_null(c), width)
        cols.append(c.alias(name))
        if source == "ts":
            cols.append(from_epoch_millis(F.col("ts")).alias("start_time"))
    order = ["artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length",
             "level", "location", "method", "page", "registration", "session_id", "song", "status",
             "ts", "start_time", "user_agent", "user_id"]
    return log.select(*cols).select(*order)


def stage_songs(songs: DataFrame) -> DataFrame:
    """Typed staging copy of song records: blank text becomes null, all else as stored."""
    out = []
    for f in songs.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string" and f.name != "source_file":
            c = blank_to_null(c)
        out.append(c.alias(f.name))
    return songs.select(*out)


def songs_dim(songs: DataFrame) -> DataFrame:
    """Distinct song attributes of records that have a song id."""
    return songs.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS).distinct()


def artists_dim(songs: DataFrame) -> DataFrame:
    """Distinct artist attributes of records that have an artist id."""
    return (songs.where(F.col("artist_id").isNotNull())
                 .select("artist_id",
                         F.col("artist_name").alias("name"),
                         F.col("artist_location").alias("location"),
                         F.col("artist_latitude").alias("latitude"),
                         F.col("artist_longitude").alias("longitude"))
                 .distinct())


def _user_plays(log: DataFrame) -> DataFrame:
    return plays(log).withColumn("user_id", user_id("userId")).where(F.col("user_id").isNotNull())


def users_distinct(log: DataFrame) -> DataFrame:
    """Distinct user attributes over plays; a change of level or name adds a row."""
    return (_user_plays(log)
            .select("user_id", F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def users_current(log: DataFrame) -> DataFrame:
    """One row per user: names and gender of the first play, level of the newest."""
    p = _user_plays(log)
    order = [F.col(c) for c in EVENT_ORDER]
    return (p.groupBy("user_id")
             .agg(F.min(F.struct(*order, F.col("firstName"), F.col("lastName"), F.col("gender"))).alias("f"),
                  F.max(F.struct(*order, F.col("level"))).alias("l"))
             .select("user_id", F.col("f.firstName").alias("first_name"),
                     F.col("f.lastName").alias("last_name"), F.col("f.gender").alias("gender"),
                     F.col("l.level").alias("level")))


def time_rows(start_times: DataFrame, weekday_style: str = "monday0") -> DataFrame:
    """Calendar parts of each distinct ``start_time``."""
    distinct = start_times.select("start_time").distinct()
    return distinct.select("start_time", *calendar_parts(F.col("start_time"), weekday_style))


def time_dim(log: DataFrame, weekday_style: str = "monday0") -> DataFrame:
    """Each distinct play timestamp (milliseconds kept) with its calendar parts."""
    return time_rows(plays(log).select(from_epoch_millis("ts").alias("start_time")), weekday_style)


def _fact_select(df: DataFrame, songplay_id, start_time, *more: str) -> DataFrame:
    return df.select(
        songplay_id.alias("songplay_id"), start_time.alias("start_time"),
        user_id("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), *more)


def songplays_matched(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays matched to song records on title and artist name, with partition columns.

    Unmatched plays drop and a play matching n records gives n rows.  The id
    is unique but not stable between runs.
    """
    s = songs.select("song_id", "artist_id", "title", "artist_name")
    joined = join_inner_multi(plays(log), s, [("song", "title"), ("artist", "artist_name")])
    fact = _fact_select(joined, F.monotonically_increasing_id(), from_epoch_millis("ts"))
    return fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))


def songplays_distinct(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched plays at whole seconds, deduplicated, numbered from 0."""
    s = songs.select("song_id", "artist_id", "title", "artist_name")
    joined = join_inner_multi(plays(log), s, [("song", "title"), ("artist", "artist_name")])
    fact = _fact_select(joined, F.lit(None), truncate_to_second(from_epoch_millis("ts"))).drop("songplay_id")
    fact = fact.distinct()
    numbered = sequence_id(fact, ["start_time", "session_id", "user_id", "song_id", "artist_id"],
                           "songplay_id", start=0)
    return numbered.select(*FACT_COLUMNS)


def keyed_start_time(ts_col="ts"):
    return from_epoch_whole_seconds(ts_col)


def songplays_keyed(log: DataFrame, songs: DataFrame, *more: str) -> DataFrame:
    """Every play with a user, keyed by a hash of session and second, with ``more`` columns of the log.

    Plays left-join song records on title, artist name and length, so an
    unmatched play keeps one row with null ids and a play matching n records
    gives n rows.
    """
    p = plays(log).where(user_id("userId").isNotNull())
    s = songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = join_left_multi(p, s, [("song", "title"), ("artist", "artist_name"), ("length", "duration")])
    start = keyed_start_time()
    key = hash_key(F.col("sessionId"), F.date_format(start, "yyyy-MM-dd HH:mm:ss"))
    return _fact_select(joined, key, start, *more)


def first_songs(songs: DataFrame, *more: str) -> DataFrame:
    """First record per song id in ``source_file`` order (insert-if-absent semantics), with ``more`` columns of it."""
    s = songs.where(F.col("song_id").isNotNull()).select("song_id", "source_file", *[c for c in SONG_COLUMNS if c != "song_id"], *more)
    return first_per_key(s, "song_id", "source_file").select(*SONG_COLUMNS, *more)


def first_artists(songs: DataFrame, *more: str) -> DataFrame:
    """First record per artist id in ``source_file`` order, with ``more`` columns of it."""
    a = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "source_file", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"), *more)
    return first_per_key(a, "artist_id", "source_file").select(*ARTIST_COLUMNS, *more)


def song_lookup(songs_table: DataFrame, artists_table: DataFrame) -> DataFrame:
    """One candidate per (title, duration, artist name): the smallest song id.

    The plays are matched against this table, so each play finds at most one
    row and the fact keeps exactly one row per play.  Songs and artists both grow
    with the song files, so they meet in a shuffle rather than through the driver.
    """
    cand = songs_table.select("song_id", "title", "duration", "artist_id").join(
        artists_table.select("artist_id", "name").hint("merge"), "artist_id")
    return (cand.groupBy("title", "duration", "name")
                .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
                .select("title", "duration", "name",
                        F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id")))


def songplays_lookup_rows(play_rows: DataFrame, songs_table: DataFrame, artists_table: DataFrame) -> DataFrame:
    """Plays with ids looked up in the song and artist tables, not yet numbered."""
    return looked_up_plays(play_rows, song_lookup(songs_table, artists_table))


def looked_up_plays(play_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays with ids from the result of :func:`song_lookup`, not yet numbered.

    Columns that follow from others are left to :func:`number_plays`: these rows are moved and stored to be numbered.
    """
    joined = join_left_multi(play_rows, lookup, [("song", "title"), ("length", "duration"), ("artist", "name")])
    return joined.select(
        "ts", "sessionId", "itemInSession", user_id("userId").alias("user_id"), "level",
        "song_id", "artist_id", "location", F.col("userAgent").alias("user_agent"))


def number_plays(rows: DataFrame, start: int = 1) -> DataFrame:
    """Number looked-up plays from ``start`` in event order."""
    numbered = sequence_id(rows, EVENT_ORDER, "songplay_id", start=start)
    made = {"start_time": from_epoch_millis("ts"), "session_id": F.col("sessionId")}
    return numbered.withColumns(made).select(*FACT_COLUMNS)


def songplays_lookup(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Exactly one fact row per play, ids looked up in the dimensions, numbered from 1."""
    rows = songplays_lookup_rows(plays(log), first_songs(songs), first_artists(songs))
    return number_plays(rows, 1)
