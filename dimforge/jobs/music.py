"""Music-star load jobs: stage, load under a conflict rule, check, report counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import loads, quality
from dimforge.plans import listening, music
from dimforge.session import read_table, run_folder
from dimforge.sources import files

log = logging.getLogger(__name__)

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]

# Declared schemas of the raw song files and log files.
SONG_FILE_SCHEMA = ("song_id string, num_songs int, artist_id string, artist_latitude double, "
                    "artist_longitude double, artist_location string, artist_name string, title string, "
                    "duration double, year int, source_file string")
LOG_FILE_SCHEMA = ("artist string, auth string, firstName string, gender string, itemInSession int, "
                   "lastName string, length double, level string, location string, method string, "
                   "page string, registration double, sessionId int, song string, status int, ts bigint, "
                   "userAgent string, userId string, source_file string")

# Date that splits the log into a stored part and a later batch, for load demonstrations.
SPLIT_DATE = "2018-11-15"


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "play_log"), read_table(spark, data_dir, "song_records")


def _read_back(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def file_date(source_file="source_file"):
    """The day in a daily log file name (``…/YYYY-MM-DD-events.json``)."""
    return F.to_date(F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))


def build_star(log_df: DataFrame, songs_df: DataFrame, output: str) -> dict[str, str]:
    """Stage both inputs, then write the keyed fact and four dimensions below ``output``.

    Staging tables are typed copies of the inputs, replaced on every run.  The
    star is built from the inputs as delivered, so staging's blank-to-null and
    width rules do not change which plays match which songs.
    """
    paths = {name: f"{output}/{name}" for name in ["staging_events", "staging_songs", *STAR_TABLES]}
    loads.write_parquet(music.stage_events(log_df), paths["staging_events"])
    loads.write_parquet(music.stage_songs(songs_df), paths["staging_songs"])
    loads.write_parquet(music.songplays_keyed(log_df, songs_df), paths["songplays"])
    loads.write_parquet(music.users_current(log_df), paths["users"])
    loads.write_parquet(music.songs_dim(songs_df), paths["songs"])
    loads.write_parquet(music.artists_dim(songs_df), paths["artists"])
    spark = log_df.sparkSession
    fact = spark.read.parquet(paths["songplays"])
    loads.write_parquet(music.time_rows(fact), paths["time"])
    return paths


def star_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Expected-value checks over the loaded star."""
    return quality.check_expected([
        ("users_null_user_id", tables["users"].agg(F.count_if(F.col("user_id").isNull())), 0),
        ("songs_null_song_id", tables["songs"].agg(F.count_if(F.col("song_id").isNull())), 0),
        ("songplays_null_start_time", tables["songplays"].agg(F.count_if(F.col("start_time").isNull())), 0),
        ("time_duplicate_start_time",
         tables["time"].groupBy("start_time").count().agg(F.count_if(F.col("count") > 1)), 0),
    ])


def _checked(results: DataFrame) -> DataFrame:
    """Materialise the (small) check results, log them, and fail once if any missed."""
    spark = results.sparkSession
    rows = results.collect()
    for r in rows:
        log.info("check %s: actual %s expected %s passed %s", r["check_name"], r["actual"], r["expected"], r["passed"])
    fixed = spark.createDataFrame(rows, results.schema)
    return quality.raise_if_failed(fixed, "check_name")


def music_star_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stage, load the keyed fact and four dimensions, check, and count rows per table."""
    output = output or run_folder(spark, "music_star_load")
    log_df, songs_df = _inputs(spark, data_dir)
    paths = build_star(log_df, songs_df, output)
    tables = _read_back(spark, {t: paths[t] for t in STAR_TABLES})
    checks = star_checks(tables)
    _checked(checks.where(F.col("check_name").isin("users_null_user_id", "songs_null_song_id")))
    return quality.row_counts(tables)


def music_quality_checks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the star, run every expected-value check, and fail once if any missed."""
    output = output or run_folder(spark, "music_quality_checks")
    log_df, songs_df = _inputs(spark, data_dir)
    tables = _read_back(spark, {t: p for t, p in build_star(log_df, songs_df, output).items() if t in STAR_TABLES})
    return _checked(star_checks(tables))


def star_constraint_check(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the loaded star; reports, never fails."""
    output = output or run_folder(spark, "star_constraint_check")
    log_df, songs_df = _inputs(spark, data_dir)
    tables = _read_back(spark, {t: p for t, p in build_star(log_df, songs_df, output).items() if t in STAR_TABLES})
    return quality.check_constraints(
        tables,
        primary_keys=[("songplays_pk", "songplays", "songplay_id"), ("users_pk", "users", "user_id"),
                      ("songs_pk", "songs", "song_id"), ("artists_pk", "artists", "artist_id"),
                      ("time_pk", "time", "start_time")],
        not_null=[("songplays_start_time_not_null", "songplays", "start_time")],
        foreign_keys=[("songplays_user_fk", "songplays", "user_id", "users", "user_id"),
                      ("songplays_song_fk", "songplays", "song_id", "songs", "song_id"),
                      ("songplays_artist_fk", "songplays", "artist_id", "artists", "artist_id"),
                      ("songplays_time_fk", "songplays", "start_time", "time", "start_time")],
    )


# Which artists listeners of each gender play.
ARTISTS_BY_GENDER = """
SELECT p.artist_id, a.artist, u.gender, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM songplays p
JOIN users u ON u.user_id = p.user_id
LEFT JOIN (SELECT artist_id, min(name) AS artist FROM artists GROUP BY artist_id) a ON a.artist_id = p.artist_id
WHERE p.artist_id IS NOT NULL
GROUP BY p.artist_id, a.artist, u.gender
"""


def star_sql_report(spark: SparkSession, data_dir: str, query: str = ARTISTS_BY_GENDER,
                    output: str | None = None) -> DataFrame:
    """Build the star and answer one SQL query that names its tables."""
    paths = build_star(*_inputs(spark, data_dir), output or run_folder(spark, "star_sql_report"))
    return files.sql_over_views(spark, query, **_read_back(spark, {t: paths[t] for t in STAR_TABLES}))


def stage_song_files(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Replace the staging table at ``output`` with every song file at any depth below ``root``.

    Text that is empty or white space becomes null; each row keeps the path it
    came from (the file's own ``source_file`` field when present).
    """
    songs_df = files.scan_json_schema(spark, root, SONG_FILE_SCHEMA)
    songs_df = songs_df.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_path")))
    return spark.read.parquet(loads.write_parquet(music.stage_songs(songs_df), output))


def music_lake_build(spark: SparkSession, song_files: str, log_files: str, output: str) -> DataFrame:
    """Read song and log JSON files and write the star as partitioned Parquet folders.

    songs are partitioned by year and artist, time and songplays by year and
    month; each folder is replaced.  Returns row counts read back from the
    written folders.
    """
    songs_df = files.scan_json_schema(spark, song_files, SONG_FILE_SCHEMA)
    songs_df = songs_df.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_path")))
    log_df = files.scan_json_schema(spark, log_files, LOG_FILE_SCHEMA)
    paths = {t: f"{output}/{t}" for t in ["songs", "artists", "users", "time", "songplays"]}
    folders = songs_df.select("year", "artist_id").distinct().count()
    loads.write_partitioned(music.songs_dim(songs_df), paths["songs"], ["year", "artist_id"], folders=folders)
    loads.write_parquet(music.artists_dim(songs_df), paths["artists"])
    loads.write_parquet(music.users_distinct(log_df), paths["users"])
    loads.write_partitioned(music.time_dim(log_df), paths["time"], ["year", "month"])
    loads.write_partitioned(music.songplays_matched(log_df, songs_df), paths["songplays"], ["year", "month"])
    return quality.row_counts(read_lake(spark, output))


# Schemas of the lake tables, partition columns included, for reading them back typed.
LAKE_SCHEMAS = {
    "songs": "song_id string, title string, duration double, year int, artist_id string",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "time": "start_time timestamp, hour int, day int, week int, weekday int, year int, month int",
    "songplays": ("songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
                  "artist_id string, session_id int, location string, user_agent string, year int, month int"),
}


def read_lake(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The lake tables read back with declared schemas (partition values keep their types)."""
    return {t: loads.read_partitioned(spark, f"{output}/{t}", s, ["artist_id"] if t == "songs" else [])
            for t, s in LAKE_SCHEMAS.items()}


# Warehouse tables: two staging tables holding the inputs as delivered, and the star.
WAREHOUSE_TABLES = {
    "staging_events": LOG_FILE_SCHEMA,
    "staging_songs": SONG_FILE_SCHEMA,
    "songplays": ("songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
                  "artist_id string, session_id int, location string, user_agent string"),
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "time": "start_time timestamp, hour int, day int, week int, month int, year int, weekday int",
}


def music_warehouse_load(spark: SparkSession, data_dir: str, database: str = "music_dw",
                         location: str | None = None) -> DataFrame:
    """Reset the warehouse tables, stage both inputs, then insert the star from staging.

    The fact is the distinct matched plays at whole seconds; time rows come
    from the loaded fact.
    """
    location = location or run_folder(spark, "music_warehouse_load")
    loads.reset_tables(spark, database, WAREHOUSE_TABLES, location)
    log_df, songs_df = _inputs(spark, data_dir)
    q = lambda t: f"`{database}`.`{t}`"
    loads.load_staging(log_df.select(*[c.split()[0] for c in LOG_FILE_SCHEMA.split(", ")]), q("staging_events"))
    loads.load_staging(songs_df.select(*[c.split()[0] for c in SONG_FILE_SCHEMA.split(", ")]), q("staging_songs"))
    events, songs = spark.table(q("staging_events")), spark.table(q("staging_songs"))
    loads.load_fact(music.songplays_distinct(events, songs), q("songplays"))
    loads.load_dimension(music.users_distinct(events), q("users"), truncate=True)
    loads.load_dimension(music.songs_dim(songs), q("songs"), truncate=True)
    loads.load_dimension(music.artists_dim(songs), q("artists"), truncate=True)
    loads.load_dimension(music.time_rows(spark.table(q("songplays"))).select(*music.TIME_COLUMNS), q("time"),
                         truncate=True)
    return quality.row_counts({t: spark.table(q(t)) for t in WAREHOUSE_TABLES})


def dimension_load_modes(spark: SparkSession, data_dir: str, location: str | None = None,
                         database: str = "music_modes") -> DataFrame:
    """Load the artist dimension twice more into a filled table, once per mode, and count."""
    location = location or run_folder(spark, "dimension_load_modes")
    _, songs_df = _inputs(spark, data_dir)
    dim = music.artists_dim(songs_df)
    results = []
    for mode in ["append", "truncate"]:
        table = f"artists_{mode}"
        loads.reset_tables(spark, database, {table: WAREHOUSE_TABLES["artists"]}, location)
        name = f"`{database}`.`{table}`"
        loads.load_dimension(dim, name, truncate=False)
        for _ in range(2):
            loads.load_dimension(dim, name, truncate=(mode == "truncate"))
        t = spark.table(name)
        per_row = t.groupBy(*t.columns).count()
        results.append(per_row.agg(F.sum("count").cast("long").alias("row_count"),
                                   F.count(F.lit(1)).alias("distinct_count"))
                              .select(F.lit(mode).alias("mode"), "row_count", "distinct_count"))
    return results[0].unionByName(results[1])


def songplays_load_append(spark: SparkSession, data_dir: str, location: str | None = None,
                          database: str = "music_append") -> DataFrame:
    """Fill a fact table with October's keyed plays, then append the rest by column position."""
    location = location or run_folder(spark, "songplays_load_append")
    log_df, songs_df = _inputs(spark, data_dir)
    ddl = ("songplay_id string, start_time timestamp, user_id int, level string, song_id string, "
           "artist_id string, session_id int, location string, user_agent string")
    loads.reset_tables(spark, database, {"songplays": ddl}, location)
    name = f"`{database}`.`songplays`"
    t = music.from_epoch_millis("ts")
    october = (t >= F.lit("2018-10-01").cast("timestamp")) & (t < F.lit("2018-11-01").cast("timestamp"))
    loads.load_fact(music.songplays_keyed(log_df.where(october), songs_df), name)
    loads.load_fact(music.songplays_keyed(log_df.where(~october), songs_df), name)
    return spark.table(name)


def songplay_sequence_continue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Number two separate loads of the looked-up fact with one counter that continues.

    Load 1 is the plays of log files dated before the split date, load 2 the
    rest.  Load 2 starts after the largest id stored by load 1.
    """
    output = output or run_folder(spark, "songplay_sequence_continue")
    log_df, songs_df = _inputs(spark, data_dir)
    first_songs, first_artists = music.first_songs(songs_df), music.first_artists(songs_df)
    early = file_date() < F.lit(SPLIT_DATE).cast("date")
    path = f"{output}/songplays"
    for part in (early, ~early):
        rows = music.songplays_lookup_rows(music.plays(log_df.where(part)), first_songs, first_artists)
        stored = _stored_max(spark, path, "songplay_id")
        numbered = music.number_plays(rows, stored + 1)
        numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _stored_max(spark: SparkSession, path: str, col: str) -> int:
    """Largest stored value of a counter column; 0 for a table not written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return 0
    value = spark.read.parquet(path).agg(F.max(col)).first()[0]
    return int(value or 0)


def songs_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert song rows only for absent ids: the stored resend rows win, then the earliest record."""
    _, songs_df = _inputs(spark, data_dir)
    with_id = songs_df.where(F.col("song_id").isNotNull())
    resend = with_id.where(F.col("source_file").startswith("song_data/resend/"))
    target = music.first_songs(resend)
    batch = with_id.select(*music.SONG_COLUMNS, "source_file")
    return loads.insert_if_absent(target, batch, "song_id", "source_file")


def _user_batch(plays: DataFrame) -> DataFrame:
    return (plays.withColumn("user_id", F.col("userId").try_cast("int")).where(F.col("user_id").isNotNull())
                 .select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                         "gender", "level", *music.EVENT_ORDER))


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users: stored names and gender stay, level takes the newest batch value."""
    log_df, _ = _inputs(spark, data_dir)
    early = music.from_epoch_millis("ts") < F.lit(SPLIT_DATE).cast("timestamp")
    target = music.users_current(log_df.where(early))
    batch = _user_batch(music.plays(log_df.where(~early)))
    return loads.upsert_columns(target, batch, "user_id", ["level"], music.EVENT_ORDER)


def session_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the session-and-item table with later files' rows; the last row written wins."""
    log_df, _ = _inputs(spark, data_dir)
    early = file_date() < F.lit(SPLIT_DATE).cast("date")
    target = listening.session_item_table(log_df.where(early))
    batch = listening.session_item_source(log_df.where(~early))
    return loads.upsert_rows(target, batch, ["session_id", "item_in_session"], listening.WRITE_ORDER)


def listening_query_tables(spark: SparkSession, data_dir: str, output: str | None = None,
                           database: str = "listening", buckets: int = 8) -> DataFrame:
    """Write the quoted CSV extract and the three keyed tables, each bucketed by its partition key
    and sorted by its clustering key; count rows (distinct keys) per table."""
    output = output or run_folder(spark, "listening_query_tables")
    log_df, _ = _inputs(spark, data_dir)
    loads.write_csv_quoted(listening.listening_extract(log_df), f"{output}/event_extract")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    layout = {
        "song_by_session_item": (listening.session_item_table(log_df), ["session_id"], ["item_in_session"]),
        "songs_by_user_session": (listening.user_session_table(log_df), ["user_id", "session_id"], ["item_in_session"]),
        "listeners_by_song": (listening.song_listener_table(log_df), ["song"], ["user_id"]),
    }
    counts = {"event_extract": loads.read_csv_quoted(spark, f"{output}/event_extract", EXTRACT_SCHEMA)}
    for name, (df, key, sort) in layout.items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        loads.write_clustered(df, table, key, sort, f"{output}/{name}", buckets)
        counts[name] = spark.table(table)
    return quality.row_counts(counts)


EXTRACT_SCHEMA = ("artist string, firstName string, gender string, itemInSession int, lastName string, "
                  "length double, level string, location string, sessionId int, song string, userId string")


def listening_csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the event extract as quoted CSV with a header and read it back typed."""
    output = output or run_folder(spark, "listening_csv_export")
    log_df, _ = _inputs(spark, data_dir)
    path = loads.write_csv_quoted(listening.listening_extract(log_df), f"{output}/event_extract")
    return loads.read_csv_quoted(spark, path, EXTRACT_SCHEMA)


def star_physical_layout(spark: SparkSession, data_dir: str, output: str | None = None,
                         database: str = "music_layout", buckets: int = 8) -> DataFrame:
    """Write the star co-located by artist and sorted by time, and describe the layout.

    The fact and the song and artist dimensions are bucketed on ``artist_id``
    with the same bucket count, so joins between them on the artist need no
    shuffle; the fact is sorted by ``start_time`` inside each bucket and the
    time dimension is sorted by ``start_time``.
    """
    output = output or run_folder(spark, "star_physical_layout")
    log_df, songs_df = _inputs(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    layout = {
        "songplays": (music.songplays_keyed(log_df, songs_df), ["artist_id"], ["start_time"]),
        "songs": (music.songs_dim(songs_df), ["artist_id"], ["song_id"]),
        "artists": (music.artists_dim(songs_df), ["artist_id"], ["artist_id"]),
        "users": (music.users_current(log_df), ["user_id"], ["user_id"]),
        "time": (music.time_dim(log_df), ["start_time"], ["start_time"]),
    }
    rows = []
    for name, (df, key, sort) in layout.items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        loads.write_clustered(df, table, key, sort, f"{output}/{name}", buckets)
        rows.append((name, ",".join(key), ",".join(sort), buckets))
    described = spark.createDataFrame(rows, "table_name string, bucket_columns string, sort_columns string, "
                                            "buckets int")
    counts = quality.row_counts({name: spark.table(f"`{database}`.`{name}`") for name in layout})
    return described.join(counts, "table_name")
