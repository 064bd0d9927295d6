"""Arrivals with their codes spelled out and port profiles, on made-up rows."""

from __future__ import annotations

from dimforge.jobs import reports
from dimforge.plans import arrivals
from dimforge.session import read_table


def test_every_arrival_record_once_with_its_labels(spark):
    rows = [(1.0, "jan", 20454.0, None, 101.0, 7.0, "NYC", "NY", 1.0, 2.0, "B2", "AA", "12", "F", 30.0),
            (1.0, "jan", 20454.0, None, 101.0, 7.0, "NYC", "NY", 1.0, 2.0, "B2", "AA", "12", "F", 30.0),
            (1.0, "feb", 20454.0, 20455.0, None, 101.5, "nyc", None, None, 9.0, "F1", None, None, None, None)]
    table = spark.createDataFrame(rows, "cicid double, source_file string, arrdate double, depdate double, i94cit double, i94res double, "
                                        "i94port string, i94addr string, i94mode double, i94visa double, visatype string, airline string, "
                                        "fltno string, gender string, i94bir double")
    countries = spark.createDataFrame([(101, "ALBANIA"), (101, "ZZ")], "code int, country string")
    ports = spark.createDataFrame([("NYC", "NEW YORK")], "abbr_code string, city string")
    states = spark.createDataFrame([("NY", "NEW YORK")], "abbr_code string, state string")
    modes = spark.createDataFrame([(1, "Air")], "code int, mode string")
    found = {r.source_file: tuple(r)[3:] for r in arrivals.arrivals_enriched(table, countries, ports, states, modes).collect()}
    assert found["jan"] == (None, "ALBANIA", None, "NEW YORK", "NEW YORK", "Air", "Pleasure", "B2", "AA", "12", "F", 30)
    assert found["feb"][1:] == (None, None, None, None, None, None, "F1", None, None, None, None)


def test_no_arrival_is_lost(spark, odd_dir):
    table = read_table(spark, odd_dir, "arrivals")
    assert reports.arrivals_enriched(spark, odd_dir).count() == table.select("cicid", "source_file").distinct().count()


def test_ports_find_their_city_by_name_and_state(spark):
    came = spark.createDataFrame([(1.0, "a", "X"), (1.0, "a", "X"), (2.0, "a", "X"), (3.0, "a", "Q")], "cicid double, source_file string, i94port string")
    ports = spark.createDataFrame([("X", "Lake City , tx"), ("Y", "LAKE CITY, OH"), ("Z", "No Comma"), ("W", "Añb, Sub, TX")], "code string, label string")
    people = spark.createDataFrame([("lake city", "TX", "90", "5"), ("Lake City", "TX", "100", None)],
                                   "City string, StateCode string, TotalPopulation string, ForeignBorn string")
    fields = spark.createDataFrame([("Lake City", "US-TX"), ("LAKE CITY", "US-TX"), ("Lake City", "CA-TX"), (None, "US-TX")],
                                   "municipality string, iso_region string")
    found = {r[0]: tuple(r)[1:] for r in arrivals.port_city_profile(came, ports, people, fields).collect()}
    assert found == {"X": ("LAKE CITY", "TX", 2, 100, 5, 2), "Y": ("LAKE CITY", "OH", 0, None, None, 0),
                     "Z": ("NO COMMA", None, 0, None, None, 0), "W": ("AÑB", "TX", 0, None, None, 0)}
