"""Arrival-model build: seventeen tables written as Parquet, then checked and sampled."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import loads, quality
from dimforge.operators.releases import Release, TableStore
from dimforge.plans import arrivals as arrival_joins
from dimforge.plans import immigration
from dimforge.session import read_table, run_folder
from dimforge.sources import labels as label_source

log = logging.getLogger(__name__)

# Written tables: name -> (sub-folder, partition columns).
TABLES = {
    "fact_immigration": ("immigration_data", ["state_code"]),
    "dim_immigration_entdepa": ("immigration_data", []),
    "dim_immigration_entdepd": ("immigration_data", []),
    "dim_immigration_visa": ("immigration_data", []),
    "dim_immigration_airline": ("immigration_data", []),
    "dim_immigration_personal": ("immigration_data", []),
    "dim_airport_type": ("airport_data", []),
    "dim_airport_city_state_code": ("airport_data", []),
    "dim_airport": ("airport_data", []),
    "dim_temperature_city": ("temperature_data", []),
    "dim_temperature_usa": ("temperature_data", []),
    "dim_demographics_race": ("demographics_data", []),
    "dim_demographics_city_race": ("demographics_data", []),
    "dim_demographics_city_population": ("demographics_data", []),
    "country_code": ("label_data", []),
    "city_code": ("label_data", []),
    "state_code": ("label_data", []),
}

# Generated id columns, ignored by the all-null-row check.
GENERATED_IDS = {
    "fact_immigration": ["immigration_id"],
    "dim_immigration_airline": ["immigration_airline_id"],
    "dim_immigration_personal": ["immi_personal_id"],
}


def model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seventeen tables as DataFrames over the input tables."""
    arrivals = read_table(spark, data_dir, "arrivals")
    airports = read_table(spark, data_dir, "airport_codes")
    temps = read_table(spark, data_dir, "city_temperatures")
    demo = read_table(spark, data_dir, "city_demographics")
    entries = label_source.parse_value_labels(read_table(spark, data_dir, "label_lines"))
    return {
        "fact_immigration": immigration.immigration_fact(arrivals),
        "dim_immigration_entdepa": immigration.arrival_flag_dim(spark),
        "dim_immigration_entdepd": immigration.departure_flag_dim(spark),
        "dim_immigration_visa": immigration.visa_dim(spark),
        "dim_immigration_airline": immigration.immigration_airline_dim(arrivals),
        "dim_immigration_personal": immigration.immigration_personal_dim(arrivals),
        "dim_airport_type": immigration.airport_type_dim(spark),
        "dim_airport_city_state_code": immigration.airport_city_state(airports),
        "dim_airport": immigration.airport_dim(airports),
        "dim_temperature_city": immigration.temperature_city_dim(temps),
        "dim_temperature_usa": immigration.temperature_usa_dim(temps),
        "dim_demographics_race": immigration.race_dim(spark),
        "dim_demographics_city_race": immigration.city_race_bridge(demo),
        "dim_demographics_city_population": immigration.city_population_dim(demo),
        "country_code": label_source.country_labels(entries),
        "city_code": label_source.port_labels(entries),
        "state_code": label_source.state_labels(entries),
    }


def table_path(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{TABLES[name][0]}/{name}"


def write_model(spark: SparkSession, data_dir: str, output: str) -> dict[str, DataFrame]:
    """Write every table (each replaced) and return the definitions used."""
    tables = model_tables(spark, data_dir)
    for name, df in tables.items():
        by = TABLES[name][1]
        if by:
            loads.write_partitioned(df, table_path(output, name), by)
        else:
            loads.write_parquet(df, table_path(output, name))
    return tables


def read_model(spark: SparkSession, output: str, definitions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Written tables read back, columns in their defining order (partition columns move last on disk)."""
    def read(name: str, df: DataFrame) -> DataFrame:
        path, by = table_path(output, name), TABLES[name][1]
        return loads.read_partitioned(spark, path, df.schema, by) if by else spark.read.parquet(path).select(*df.columns)

    return {name: read(name, df) for name, df in definitions.items()}


def quality_report(spark: SparkSession, output: str, definitions: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: rows, all-null rows, schema match, empty files, passed.

    Row and all-null counts come from one aggregate per table; the file check
    lists and scans the whole output root once and groups by table folder.
    """
    written = {name: spark.read.parquet(table_path(output, name)) for name in definitions}
    stats = None
    for name, df in written.items():
        cols = [c for c in df.columns if c not in GENERATED_IDS.get(name, ())]
        all_null = F.lit(True)
        for c in cols:
            all_null = all_null & F.col(c).isNull()
        part = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(all_null).alias("all_null_rows")) \
                 .select(F.lit(name).alias("table_name"), "row_count", "all_null_rows")
        stats = part if stats is None else stats.unionByName(part)
    schema_rows = spark.createDataFrame(
        [(name, table_path(output, name),
          quality.schema_matches(written[name].schema, _as_written(df, written[name]).schema))
         for name, df in definitions.items()],
        "table_name string, folder string, schema_ok boolean")
    files = quality.empty_files_per_table(spark, output)
    # Listed folders are qualified URIs; tables are matched on their last two path segments.
    leaf = r"([^/]+/[^/]+)$"
    joined = schema_rows.withColumn("_leaf", F.regexp_extract("folder", leaf, 1)).join(
        files.withColumn("_leaf", F.regexp_extract("folder", leaf, 1)).drop("folder"), "_leaf", "left")
    empty = F.when(F.col("files").isNull() | (F.col("files") == 0), F.lit(1)).otherwise(F.col("empty_files"))
    report = stats.join(joined.select("table_name", "schema_ok", empty.cast("long").alias("empty_files")), "table_name")
    passed = (F.col("row_count") > 0) & (F.col("all_null_rows") == 0) & F.col("schema_ok") & (F.col("empty_files") == 0)
    return report.select("table_name", "row_count", "all_null_rows", "schema_ok", "empty_files",
                         passed.alias("passed"))


def _as_written(df: DataFrame, written: DataFrame) -> DataFrame:
    """``df`` with the columns that became folder names at the end, where a reader puts them."""
    folders = [part.split("=")[0] for part in (written.inputFiles() or [""])[0].split("/") if "=" in part]
    return df.select(*[c for c in df.columns if c not in folders], *[c for c in folders if c in df.columns])


def _fail_after(report: DataFrame) -> DataFrame:
    rows = report.collect()
    fixed = report.sparkSession.createDataFrame(rows, report.schema)
    for r in rows:
        log.info("table %s: %s", r["table_name"], r.asDict())
    return quality.raise_if_failed(fixed, "table_name")


def sample_joins(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six sample joins between written tables."""
    ports = tables["city_code"]
    arrival_ports = arrival_joins.arrival_port_join(tables["fact_immigration"], ports)
    return {
        "temperature_airport_join": arrival_joins.temperature_airport_join(tables["dim_temperature_usa"],
                                                                          tables["dim_airport"]),
        "airport_state_port_join": arrival_joins.airport_state_port_join(tables["dim_airport_city_state_code"], ports),
        "airport_port_join": arrival_joins.airport_port_join(tables["dim_airport"], ports),
        "arrival_port_join": arrival_ports,
        "arrival_port_location_join": arrival_joins.arrival_port_location_join(arrival_ports,
                                                                              tables["dim_temperature_city"]),
        "location_population_join": arrival_joins.location_population_join(
            tables["dim_temperature_city"], tables["dim_demographics_city_population"]),
    }


def immigration_model_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the seventeen tables, run the checks (failing on any miss) and the sample joins.

    Returns one row per table with its row count.
    """
    output = output or run_folder(spark, "immigration_model_build")
    definitions = write_model(spark, data_dir, output)
    _fail_after(quality_report(spark, output, definitions))
    written = read_model(spark, output, definitions)
    join_counts = quality.row_counts(sample_joins(written)).collect()
    for r in join_counts:
        log.info("sample join %s: %d rows", r["table_name"], r["row_count"])
    return quality.row_counts(written)


def immigration_quality_checks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the model, then report per table: rows, all-null rows, schema, empty files; fail on any miss."""
    output = output or run_folder(spark, "immigration_quality_checks")
    definitions = write_model(spark, data_dir, output)
    return _fail_after(quality_report(spark, output, definitions))


def lake_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the model, then discover every table below the output root and profile it."""
    output = output or run_folder(spark, "lake_profile")
    write_model(spark, data_dir, output)
    return profile_root(spark, output)


def profile_root(spark: SparkSession, root: str) -> DataFrame:
    """Name, column count and row count of every table below ``root``; fail on an empty one."""
    report = quality.profile_lake(spark, root)
    rows = report.collect()
    fixed = spark.createDataFrame(rows, report.schema)
    empty = [r["table_name"] for r in rows if r["row_count"] == 0]
    if empty:
        raise quality.QualityCheckFailed(f"empty tables: {', '.join(sorted(empty))}")
    return fixed


# Month by month ------------------------------------------------------------------

#: Tables that a monthly file refreshes, how their rows are made, and their generated id.
MONTHLY_TABLES = {
    "immigration_fact": (immigration.immigration_fact, "immigration_id"),
    "immigration_airline_dim": (immigration.immigration_airline_dim, "immigration_airline_id"),
    "immigration_personal_dim": (immigration.immigration_personal_dim, "immi_personal_id"),
}


def refresh_month(store: TableStore, arrivals: DataFrame, source_file: str) -> Release:
    """Replace what the stored tables hold from one monthly file by the rows of its new delivery.

    All three tables change together, and other months stay as they are, ids included.  A delivery that
    yields no rows empties its month.
    """
    def write(table: str):
        build, number = MONTHLY_TABLES[table]
        written = store.write_part(build(arrivals).withColumn("source_file", F.lit(source_file)), table, source_file)
        largest = store.spark.read.parquet(written.path).agg(F.max(number)).first()[0]
        return table, source_file, written, 0 if largest is None else largest + 1

    with ThreadPoolExecutor(len(MONTHLY_TABLES)) as pool:
        parts = list(pool.map(write, MONTHLY_TABLES))
    return store.publish(lambda release: reduce(lambda r, part: r.with_numbered_part(*part), parts, release))


def monthly_table(release: Release, table: str = "immigration_fact") -> DataFrame:
    """A stored monthly table with ids that are unique over all months."""
    return release.read_numbered(table, MONTHLY_TABLES[table][1])
