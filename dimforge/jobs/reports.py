"""Jobs that read the input tables and return one result table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.operators.loads import read_partitioned, write_parquet, write_partitioned
from dimforge.plans import activity, arrivals, climate, immigration, listening, music
from dimforge.session import read_table, run_folder
from dimforge.sources import labels as label_source

def _log(spark, data_dir):
    return read_table(spark, data_dir, "play_log")


def _songs(spark, data_dir):
    return read_table(spark, data_dir, "song_records")


def _arrivals(spark, data_dir):
    return read_table(spark, data_dir, "arrivals")


def label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``(block, code, label)`` entries of the value-label script."""
    return label_source.parse_value_labels(read_table(spark, data_dir, "label_lines"))


# Music star -----------------------------------------------------------------

def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.songs_dim(_songs(spark, data_dir))


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.artists_dim(_songs(spark, data_dir))


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.users_distinct(_log(spark, data_dir))


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.users_current(_log(spark, data_dir))


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.time_dim(_log(spark, data_dir))


def songplays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.songplays_matched(_log(spark, data_dir), _songs(spark, data_dir))


def songplays_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.songplays_distinct(_log(spark, data_dir), _songs(spark, data_dir))


def songplays_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.songplays_keyed(_log(spark, data_dir), _songs(spark, data_dir))


def songplays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return music.songplays_lookup(_log(spark, data_dir), _songs(spark, data_dir))


def stage_events_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Replace the staging table of log events, and return it as stored."""
    output = output or run_folder(spark, "stage_events_json")
    return spark.read.parquet(write_parquet(music.stage_events(_log(spark, data_dir)), output))


# Listening analytics --------------------------------------------------------

def top_songs_by_plays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return activity.top_songs_by_plays(_log(spark, data_dir), k)


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_hour_weekday(_log(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_listeners(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_log(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_listeners_per_song(_log(spark, data_dir))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_log_rows(_log(spark, data_dir))


# Columns profiled by column_value_domains, per input table.
PROFILED_COLUMNS = {
    "play_log": ["auth", "level", "page", "method", "status"],
    "arrivals": ["i94mode", "entdepa", "entdepd", "visatype", "gender"],
    "airport_codes": ["type"],
}


def column_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value domains of the low-cardinality raw columns, with row counts."""
    parts = [activity.value_domains(read_table(spark, data_dir, t), t, cols)
             for t, cols in PROFILED_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Listening tables -----------------------------------------------------------

def listening_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listening_extract(_log(spark, data_dir))


def song_by_session_item(spark: SparkSession, data_dir: str, session_id: int | None = None,
                         item_in_session: int | None = None) -> DataFrame:
    """Artist, song and length at one session and item; by default the log's latest play."""
    log = _log(spark, data_dir)
    table = listening.session_item_table(log)
    if session_id is None or item_in_session is None:
        return listening.rows_for_keys(table, listening.latest_session_item(log))
    return listening.song_at(table, session_id, item_in_session)


def songs_by_user_session(spark: SparkSession, data_dir: str, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """A user's songs in one session in item order; by default the session of the latest play."""
    log = _log(spark, data_dir)
    table = listening.user_session_table(log)
    if user_id is None or session_id is None:
        keys = listening.latest_user_session(log)
        return listening.rows_for_keys(table, keys).orderBy("item_in_session")
    return listening.session_songs(table, user_id, session_id)


def listeners_by_song(spark: SparkSession, data_dir: str, song: str | None = None) -> DataFrame:
    """Every listener of one song title; by default the title with the most plays."""
    log = _log(spark, data_dir)
    table = listening.song_listener_table(log)
    if song is None:
        return listening.rows_for_keys(table, listening.most_played_song(log))
    return listening.song_listeners(table, song)


# Labels ---------------------------------------------------------------------

def label_script_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_entries(spark, data_dir)


def country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_source.country_labels(label_entries(spark, data_dir))


def port_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_source.port_labels(label_entries(spark, data_dir))


def state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_source.state_labels(label_entries(spark, data_dir))


def travel_mode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_source.travel_mode_labels(label_entries(spark, data_dir))


# Arrival model --------------------------------------------------------------

def immigration_fact(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The arrival fact, written partitioned by state and read back."""
    fact = immigration.immigration_fact(_arrivals(spark, data_dir))
    output = output or run_folder(spark, "immigration_fact")
    write_partitioned(fact, output, ["state_code"])
    return read_partitioned(spark, output, fact.schema, ["state_code"])


def immigration_airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.immigration_airline_dim(_arrivals(spark, data_dir))


def immigration_personal_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.immigration_personal_dim(_arrivals(spark, data_dir))


def airport_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.airport_city_state(read_table(spark, data_dir, "airport_codes"))


def airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.airport_dim(read_table(spark, data_dir, "airport_codes"))


def temperature_city_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.temperature_city_dim(read_table(spark, data_dir, "city_temperatures"))


def temperature_usa_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.temperature_usa_dim(read_table(spark, data_dir, "city_temperatures"))


def city_race_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.city_race_bridge(read_table(spark, data_dir, "city_demographics"))


def city_population_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.city_population_dim(read_table(spark, data_dir, "city_demographics"))


def arrivals_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrivals_by_state_month(_arrivals(spark, data_dir), state_labels(spark, data_dir))


def arrival_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrival_city_climate(_arrivals(spark, data_dir), port_labels(spark, data_dir),
                                         temperature_usa_dim(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.approx_stay_quantiles(_arrivals(spark, data_dir))


def temperature_airport_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.temperature_airport_join(temperature_usa_dim(spark, data_dir), airport_dim(spark, data_dir))


def airport_state_port_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.airport_state_port_join(airport_city_state(spark, data_dir), port_labels(spark, data_dir))


def airport_port_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.airport_port_join(airport_dim(spark, data_dir), port_labels(spark, data_dir))


def arrival_port_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrival_port_join(immigration_fact(spark, data_dir), port_labels(spark, data_dir))


def arrival_port_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrival_port_location_join(arrival_port_join(spark, data_dir),
                                               temperature_city_dim(spark, data_dir))


def location_population_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.location_population_join(temperature_city_dim(spark, data_dir),
                                             city_population_dim(spark, data_dir))


def immigration_fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration.immigration_fact_rejects(_arrivals(spark, data_dir))


def stay_compliance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.stay_compliance_by_country(_arrivals(spark, data_dir), country_labels(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_level_history(_log(spark, data_dir))


def unmatched_songs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unmatched_songs_report(_log(spark, data_dir), _songs(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listener_retention(_log(spark, data_dir))


def listener_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listener_review(_log(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return activity.songs_played_together(_log(spark, data_dir), k)


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.visitors_present_by_day(_arrivals(spark, data_dir))


def arrivals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrivals_enriched(_arrivals(spark, data_dir), country_labels(spark, data_dir), port_labels(spark, data_dir),
                                      state_labels(spark, data_dir), travel_mode_labels(spark, data_dir))


def port_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ports = label_entries(spark, data_dir).where(f"block = '{label_source.PORT_BLOCK}'")
    return arrivals.port_city_profile(_arrivals(spark, data_dir), ports, read_table(spark, data_dir, "city_demographics"),
                                      read_table(spark, data_dir, "airport_codes"))


def airport_climate_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.airport_climate_nearest(read_table(spark, data_dir, "airport_codes"),
                                           read_table(spark, data_dir, "city_temperatures"))
