"""Listening analytics over the activity log.

Repeated identical log rows are delivered copies of one event, so the reports
count each distinct row once.  Aggregations are plain ``groupBy`` plans:
Spark combines partially before the shuffle, including for distinct counts,
so a listener holding a large share of all rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import from_epoch_millis, user_id, weekday
from dimforge.operators.relational import sequence_id
from dimforge.plans.music import EVENT_ORDER, plays
from dimforge.session import run_folder

# log2 of the number of buckets of the distinct-listener sketch (relative error about 1.04 / 2^(k/2)).
LISTENER_SKETCH_LG_K = 14


def distinct_events(log: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns of the log, with identical repeated rows counted once.

    All other columns only matter for telling rows apart.  Two hashes of 64 bits stand for them, so that their
    text is neither moved nor kept in memory.
    """
    rest = [c for c in log.columns if c not in needed]
    # Hashes pass over nulls, so it is hashed as well which values are missing.
    digest = lambda names: F.xxhash64(*names, *[F.isnull(c) for c in names])
    return log.select(*needed, digest(rest).alias("_one"), digest(rest[::-1]).alias("_two")).distinct().select(*needed)


def _known(c: str = "userId"):
    return F.when(F.col(c) != F.lit(""), F.col(c))


def top_songs_by_plays(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (song, artist) pairs with play and listener counts.

    Ranked by plays descending, then song and artist ascending; the top-k runs
    as a distributed ``takeOrdered`` so only ``k`` rows per partition move.
    """
    counted = (distinct_events(plays(log), "song", "artist", "userId")
               .groupBy("song", "artist")
               .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(_known()).alias("listeners")))
    order = [F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()]
    top = counted.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "song", "artist", "plays", "listeners")


def plays_by_hour_weekday(log: DataFrame) -> DataFrame:
    """Plays, distinct listeners and paid plays per weekday (Monday = 0) and UTC hour."""
    p = distinct_events(plays(log), "ts", "userId", "level").withColumn("t", from_epoch_millis("ts"))
    return (p.groupBy(weekday(F.col("t")).alias("weekday"), F.hour("t").alias("hour"))
             .agg(F.count(F.lit(1)).alias("plays"),
                  F.count_distinct(_known()).alias("listeners"),
                  F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"))
             .select(F.col("weekday").cast("int"), F.col("hour").cast("int"),
                     "plays", "listeners", "paid_plays"))


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day and level: users with at least one play, and the plays."""
    p = distinct_events(plays(log), "ts", "userId", "level").where(F.col("userId") != F.lit(""))
    return (p.groupBy(F.to_date(from_epoch_millis("ts")).alias("day"), "level")
             .agg(F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays")))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session: user, first and last event, events, plays, distinct songs, paid."""
    e = distinct_events(log, "sessionId", "userId", "ts", "page", "song", "artist", "level")
    is_play = F.col("page") == F.lit("NextSong")
    return (e.groupBy(F.col("sessionId").alias("session_id"))
             .agg(F.max(user_id(_known())).alias("user_id"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                  F.count(F.lit(1)).alias("events"),
                  F.count_if(is_play).alias("plays"),
                  F.count_distinct(F.when(is_play, F.struct("song", "artist"))).alias("distinct_songs"),
                  F.max(is_play & (F.col("level") == F.lit("paid"))).alias("paid"))
             .select("session_id", "user_id",
                     from_epoch_millis("first_ts").alias("first_event"),
                     from_epoch_millis("last_ts").alias("last_event"),
                     "events", "plays", "distinct_songs", F.coalesce("paid", F.lit(False)).alias("paid")))


def approx_listeners_per_song(log: DataFrame, lg_k: int = LISTENER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners per (song, artist) from an HLL sketch.

    The sketch keeps a compact exact list of hashed ids while a song has few
    listeners and grows into at most 2^lg_k buckets for popular songs
    (relative error about 0.8% at lg_k = 14), so memory per group stays small
    for the many rarely played songs.  It replaces the shuffle of every
    distinct (song, artist, user) triple.
    """
    p = plays(log).where(F.col("userId") != F.lit(""))
    return (p.groupBy("song", "artist")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("listeners")))


def late_log_rows(log: DataFrame) -> DataFrame:
    """Per daily log file: rows, rows dated before the file's day, and the largest lag."""
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))
    day = F.to_date(from_epoch_millis("ts"))
    rows = log.select("source_file", file_date.alias("file_date"), day.alias("day"))
    late = F.col("day") < F.col("file_date")
    return (rows.groupBy("source_file", "file_date")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(late).alias("late_rows"),
                     F.coalesce(F.max(F.when(late, F.datediff("file_date", "day"))), F.lit(0))
                      .cast("int").alias("max_days_late")))


def value_domains(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Distinct values of several columns with their row counts, in one scan.

    Each row is unpivoted to one (column, value) pair per profiled column and
    the pairs are counted; null is a value of its own.
    """
    pairs = [F.struct(F.lit(f"{table}.{c}").alias("column_name"),
                      F.col(c).cast("string").alias("value")) for c in columns]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def _spells(rows: DataFrame, *keys: str) -> DataFrame:
    """Unbroken runs of one level within ``keys``, from rows of ``level``, ``start`` and ``plays``."""
    order = Window.partitionBy(*keys).orderBy("start")
    new = (~F.lag(F.struct("level")).over(order).eqNullSafe(F.struct("level"))).cast("int")
    return (rows.withColumn("new", new).withColumn("spell", F.sum("new").over(order))
                .groupBy(*keys, "spell", "level").agg(F.min("start").alias("start"), F.sum("plays").alias("plays")))


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per unbroken run of a listener's plays at one level, with its times and plays.

    Runs are found within each day first, so a listener with a large share of all plays is spread over
    many tasks; only the runs of the days meet per listener.
    """
    rows = distinct_events(plays(log), "userId", "level", *EVENT_ORDER).withColumn("user_id", user_id("userId")).where("user_id is not null")
    rows = rows.select("user_id", "level", F.struct("ts", "sessionId", "itemInSession", "level").alias("start"),
                       F.expr("ts div 86400000").alias("day"), F.lit(1).cast("long").alias("plays"))
    spells = _spells(_spells(rows, "user_id", "day").drop("spell"), "user_id")
    following = F.lead("start.ts").over(Window.partitionBy("user_id").orderBy("spell"))
    return spells.select("user_id", F.col("spell").cast("int").alias("spell"), "level",
                         from_epoch_millis(F.col("start.ts")).alias("valid_from"),
                         from_epoch_millis(following).alias("valid_to"), "plays")


def unmatched_songs_report(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs with plays that find no record by title, artist and length, and the nearest thing to a match."""
    counted = distinct_events(plays(log), "song", "artist", "length").groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    plain = lambda c: F.lower(F.trim(c))

    def known(rows: DataFrame, mark: str, **keys) -> DataFrame:
        """``rows`` with whether a record agrees in all ``keys`` (record value by row value)."""
        records = songs.select(*[r.alias(f"_{n}") for n, (r, _) in keys.items()]).distinct().withColumn(mark, F.lit(True))
        agree = [value == F.col(f"_{n}") for n, (_, value) in keys.items()]
        return rows.join(records, agree, "left").drop(*[f"_{n}" for n in keys])

    title, artist = (F.col("title"), F.col("song")), (F.col("artist_name"), F.col("artist"))
    found = known(counted, "matched", title=title, artist=artist, length=(F.col("duration"), F.col("length")))
    pairs = (found.groupBy("song", "artist")
                  .agg(F.sum("plays").alias("plays"), F.sum(F.when(F.col("matched").isNull(), F.col("plays"))).alias("unmatched_plays"))
                  .where("unmatched_plays > 0"))
    pairs = known(pairs, "same", title=title, artist=artist)
    pairs = known(pairs, "alike", title=tuple(map(plain, title)), artist=tuple(map(plain, artist)))
    pairs = known(pairs, "titled", title=title)
    reason = F.when(F.col("same"), "length").when(F.col("alike"), "spelling").when(F.col("titled"), "artist").otherwise("absent")
    return pairs.select("song", "artist", "plays", "unmatched_plays", reason.alias("reason"))


def listener_retention(log: DataFrame) -> DataFrame:
    """Per week of first play, how many of its listeners played in each week since, weeks without any included."""
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts")))
    active = plays(log).where(F.col("userId") != F.lit("")).select("userId", week.alias("week")).distinct()
    first = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    counts = active.join(first, "userId").groupBy("cohort_week", "week").agg(F.count("*").alias("listeners"))
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("listeners").alias("cohort_size"))
    weeks = F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days")))
    grid = sizes.crossJoin(counts.agg(F.max("week").alias("last"))).select("cohort_week", "cohort_size", weeks.alias("week"))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_size",
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"))


def listener_review(log: DataFrame) -> DataFrame:
    """Each listener's plays, minutes, favourite artist and song, and longest run of days with music.

    Ties go to the smallest text, and to the earliest run.  Seconds are summed as decimals, so that the order
    in which rows are read does not show.
    """
    events = distinct_events(plays(log), "userId", "song", "artist", "length", "ts").withColumn("user_id", user_id("userId")).where("user_id is not null")
    # Counted per song first: everything else follows from far fewer rows.
    songs = events.groupBy("user_id", "song", "artist", F.to_date(from_epoch_millis("ts")).alias("day")).agg(
        F.count("*").alias("plays"), F.sum(F.col("length").cast("decimal(28,9)")).alias("seconds"))
    totals = songs.groupBy("user_id").agg(F.sum("plays").alias("plays"), (F.coalesce(F.sum("seconds").cast("double"), F.lit(0.0)) / 60).alias("minutes"))

    def favourite(*names: str) -> DataFrame:
        counted = songs.dropna(subset=list(names)).groupBy("user_id", *names).agg((-F.sum("plays")).alias("fewer"))
        return counted.groupBy("user_id").agg(F.min(F.struct("fewer", *names)).alias("top"))

    artist = favourite("artist").select("user_id", F.col("top.artist").alias("top_artist"))
    song = favourite("song", "artist").select("user_id", F.col("top.song").alias("top_song"), F.col("top.artist").alias("top_song_artist"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = (songs.select("user_id", "day").distinct().withColumn("run", F.date_sub("day", place)).groupBy("user_id", "run")
                 .agg(F.count("*").cast("int").alias("days"), F.min("day").alias("start")))
    streak = runs.groupBy("user_id").agg(F.min(F.struct((-F.col("days")).alias("fewer"), "start", "days")).alias("best"))
    return totals.join(artist, "user_id", "left").join(song, "user_id", "left").join(streak, "user_id").select(
        "user_id", "plays", "minutes", "top_artist", "top_song", "top_song_artist",
        F.col("best.days").alias("streak_days"), F.col("best.start").alias("streak_start"))


#: Songs of a session that are paired with all others of it at once.
SESSION_BLOCK = 256

#: Pairs of songs that one task counts.
PAIRS_PER_TASK = 8_000_000


def _top_partners(k: int):
    """Count the partners of each song over all rows that list some, and keep the ``k`` most frequent; rows come in order of song."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.zeros(0, np.int64)

        def top(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((pairs, -counts, pairs >> 32))
            one = pairs[order] >> 32
            rank = np.arange(len(one)) - np.searchsorted(one, one) + 1
            order, one, rank = order[rank <= k], one[rank <= k], rank[rank <= k]
            return pa.RecordBatch.from_arrays([pa.array(one.astype(np.int32)), pa.array(rank.astype(np.int32)),
                                               pa.array((pairs[order] & 0xFFFFFFFF).astype(np.int32)), pa.array(counts[order])],
                                              names=["one", "rank", "other", "sessions"])

        for batch in batches:
            if not len(batch):
                continue
            one = batch.column("one").to_numpy().astype(np.int64)
            one = np.repeat(one, batch.column("others").value_lengths().to_numpy())
            other = batch.column("others").flatten().to_numpy()
            new, times = np.unique((one << 32 | other)[one != other], return_counts=True)
            pairs, place = np.unique(np.append(pairs, new), return_inverse=True)
            counts = np.bincount(place, np.append(counts, times), len(pairs)).astype(np.int64)
            # The last song can go on in the next batch.
            done = np.searchsorted(pairs, one[-1] << 32)
            yield top(pairs[:done], counts[:done])
            pairs, counts = pairs[done:], counts[done:]
        yield top(pairs, counts)
    return run


def songs_played_together(log: DataFrame, k: int = 10) -> DataFrame:
    """For each song, the ``k`` others that share the most listening sessions with it.

    Songs are numbered in order of name and artist, so pairs are pairs of small numbers.  A song moves
    together with all songs of a session, or with blocks of them if the session is long; pairs
    come into being only where they are counted.
    """
    played = plays(log).select("sessionId", F.struct("song", "artist").alias("one")).where(
        "one.song is not null and one.artist is not null").select(F.col("sessionId").alias("session"), "one.*").distinct()
    names = sequence_id(played.select("song", "artist").distinct(), ["song", "artist"], "id")
    songs = played.join(names, ["song", "artist"]).select("session", F.col("id").cast("int").alias("id"))
    sizes = songs.groupBy("session").agg(F.ceil(F.count("*") / SESSION_BLOCK).cast("int").alias("blocks"))
    blocks = (songs.join(sizes, "session").groupBy("session", "blocks", F.pmod(F.hash("id"), "blocks").alias("block"))
                   .agg(F.collect_list("id").alias("ids")))
    path = run_folder(log.sparkSession, "sessions")
    blocks.write.parquet(path)
    blocks = log.sparkSession.read.parquet(path)
    short = blocks.where("blocks = 1").select(F.explode("ids").alias("one"), F.col("ids").alias("others"))
    long = blocks.where("blocks > 1")
    every = long.select("session", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("ids").alias("others"))
    met = long.select("session", "block", "ids").join(every, ["session", "block"]).select(F.explode("ids").alias("one"), "others")
    pairs = blocks.groupBy("session").agg(F.sum(F.size("ids")).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    top = (short.union(met).repartition(pairs // PAIRS_PER_TASK + 1, "one").sortWithinPartitions("one")
                .mapInArrow(_top_partners(k), "one int, rank int, other int, sessions long"))
    others = names.select(F.col("id").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return top.join(names.withColumnRenamed("id", "one"), "one").join(others, "other").select(
        "song", "artist", "rank", "other_song", "other_artist", "sessions")
