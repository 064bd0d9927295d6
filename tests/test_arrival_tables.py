"""Code tables, sample joins and profiles of the arrival model, on rows made up for the test."""

from __future__ import annotations

import pytest

from dimforge.jobs.immigration import immigration_model_build
from dimforge.operators import loads
from dimforge.plans import arrivals as joins
from dimforge.plans import immigration as model
from dimforge.plans.activity import value_domains
from dimforge.session import run_folder
from tests.test_immigration_fact import arrival, table


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def airports(spark):
    rows = [("KA", "small_airport", "Alpha", "12", "US-NY", "Albany", "ALB", "-73.805, 42.746"),
            ("KB", "heliport", "Beta", None, "US-NY", "albany", None, "-73.1, 42.1"),
            ("KC", "closed", "Gamma", "x", "US-TX", "Waco", None, None),
            ("KD", "closed", "Delta", "1", "US-TX", None, None, "1, 2")]
    return spark.createDataFrame(rows, "ident string, type string, name string, elevation_ft string, iso_region string, "
                                       "municipality string, iata_code string, coordinates string")


@pytest.fixture(scope="module")
def temperatures(spark):
    rows = [("2010-01-01", "1.5", "0.1", "Albany", "United States", "42.59N", "73.20W"),
            ("2010-02-01", "2.5", None, "Albany", "United States", "42.59N", "73.20W"),
            ("2010-02-01", "2.5", None, "Albany", "Australia", "34.56S", "118.00E")]
    return spark.createDataFrame(rows, "dt string, AverageTemperature string, AverageTemperatureUncertainty string, "
                                       "City string, Country string, Latitude string, Longitude string")


@pytest.fixture(scope="module")
def ports(spark):
    return spark.createDataFrame([("ALB", "ALBANY"), ("AL2", "ALBANY"), ("WAC", "WACO"), ("WAC", "ZZZ"), ("NUL", None)],
                                 "abbr_code string, city string")


def test_code_tables_number_their_values(spark):
    arrive, depart = model.arrival_flag_dim(spark), model.departure_flag_dim(spark)
    assert rows_of(arrive.where("entdepa in ('G', 'I', 'null')")) == [(1, "G"), (17, "I"), (18, "null")]
    assert rows_of(depart.where("entdepd in ('O', 'G', 'null')")) == [(1, "O"), (16, "G"), (17, "null")]
    for codes, size in ((arrive, 18), (depart, 17), (model.airport_type_dim(spark), 7), (model.race_dim(spark), 5)):
        assert [r[0] for r in codes.sort(codes.columns[0]).collect()] == list(range(1, size + 1))
        assert codes.select(codes.columns[1]).distinct().count() == size
    visas = {r["visa_type"]: r["visa"] for r in model.visa_dim(spark).collect()}
    assert (visas["B1"], visas["B2"], visas["F1"]) == (1, 2, 3)


def test_flight_and_traveller_details_are_distinct(spark):
    known = {"airline": "AA", "admnum": 5.0, "fltno": "0042", "visatype": "B2", "visapost": None, "i94cit": 101.0,
             "i94res": 102.0, "biryear": 1980.0, "gender": "F", "insnum": "7"}
    rows = table(spark, [arrival(occup=o) | known for o in "ab"] + [arrival(cicid=2.0) | known | {"i94res": None}])
    flights, people = model.immigration_airline_dim(rows), model.immigration_personal_dim(rows)
    assert rows_of(flights.drop("immigration_airline_id")) == [(i, "AA", 5, "0042", "B2", None) for i in (1, 2)]
    assert rows_of(people.drop("immi_personal_id")) == [(1, 102, 101, 1980, "F", "7"), (2, None, 101, 1980, "F", "7")]
    assert people.select("immi_personal_id").distinct().count() == 2


def test_joins_on_city_names(spark, airports, temperatures, ports):
    dim, usa, cities = model.airport_dim(airports), model.temperature_usa_dim(temperatures), model.temperature_city_dim(temperatures)
    met = joins.temperature_airport_join(usa, dim).select("month", "city", "ident", "airport_city")
    assert rows_of(met) == [(m, "ALBANY", a, "ALBANY") for m in (1, 2) for a in ("KA", "KB")]
    by_state = joins.airport_state_port_join(model.airport_city_state(airports), ports)
    assert rows_of(by_state) == [("ALBANY", "NY", "United States", "AL2"), ("ALBANY", "NY", "United States", "ALB"),
                                 ("WACO", "TX", "United States", "WAC")]
    by_port = joins.airport_port_join(dim.unionByName(dim), ports).select("ident", "abbr_code")
    assert rows_of(by_port) == [("KA", "AL2"), ("KA", "ALB"), ("KB", "AL2"), ("KB", "ALB"), ("KC", "WAC")]

    people = spark.createDataFrame([("Albany", "NY", "1", "2", None, "4", "30.5", "2.1", r) for r in ("White", "Asian")],
                                   "City string, StateCode string, MalePopulation string, FemalePopulation string, NumberOfVeterans string, "
                                   "ForeignBorn string, MedianAge string, AverageHouseholdSize string, Race string")
    found = rows_of(joins.location_population_join(cities, model.city_population_dim(people)).drop("idx"))
    assert found == [("ALBANY", 42.59, -73.2, "NY", 1, 2, None, 4, 30.5, 2.1)]


def test_arrivals_meet_their_port_and_its_place(spark, temperatures, ports):
    fact = model.immigration_fact(table(spark, [arrival(cicid=1.0, i94port="ALB"), arrival(cicid=2.0, i94port="WAC"),
                                                arrival(cicid=3.0, i94port="???")]))
    at_port = joins.arrival_port_join(fact, ports)
    assert rows_of(at_port.select("cic_id", "city")) == [(1, "ALBANY"), (2, "WACO")]
    placed = joins.arrival_port_location_join(at_port, model.temperature_city_dim(temperatures))
    assert rows_of(placed.select("cic_id", "city", "latitude", "longitude")) == [(1, "ALBANY", 42.59, -73.2)]


def test_partition_folders_keep_every_text(spark):
    rows = [(1, ""), (2, None), (3, "\\"), (4, "\\\\"), (5, "007"), (6, "a/b=c"), (7, "__HIVE_DEFAULT_PARTITION__"), (8, " ")]
    df, path = spark.createDataFrame(rows, "id long, state string"), run_folder(spark, "test")
    loads.write_partitioned(df, path, ["state"])
    assert rows_of(loads.read_partitioned(spark, path, df.schema, ["state"])) == rows
    assert spark.read.parquet(path).columns == ["id", "state"]


def test_value_domains_count_null_as_a_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 1)], "x string, y int")
    assert rows_of(value_domains(df, "t", ["x", "y"])) == [("t.x", "a", 2), ("t.x", None, 1), ("t.y", "1", 2), ("t.y", None, 1)]


def test_clustered_tables_join_without_a_shuffle(spark):
    folder = run_folder(spark, "test")
    df = spark.range(1000).selectExpr("id % 37 as k", "id as v")
    for name in ("clustered_a", "clustered_b"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        loads.write_clustered(df, name, "k", "v", f"{folder}/{name}", buckets=4)
    both = spark.table("clustered_a").hint("merge").join(spark.table("clustered_b"), "k")
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
    assert rows_of(spark.table("clustered_a")) == rows_of(df)


def test_many_small_folders_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(loads, "FOLDERS_PER_TASK", 3)
    path = run_folder(spark, "test")
    df = spark.range(24).selectExpr("id", "cast(id % 4 as int) year", "concat('a', id % 12) artist")
    for _ in range(2):
        loads.write_partitioned(df, path, ["year", "artist"], folders=12)
    written = loads.read_partitioned(spark, path, df.schema, ["artist"])
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, df.collect()))
    tasks = {f.rsplit("part-", 1)[1][:5] for f in written.inputFiles()}
    assert len(tasks) > 1 and len(written.inputFiles()) == 12
