"""The arrival fact on rows made up for the test."""

from __future__ import annotations

from dimforge.plans.arrivals import stay_compliance_by_country
from dimforge.plans.immigration import immigration_fact, immigration_fact_rejects


def arrival(**changes) -> dict:
    row = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94port": "NYC", "i94addr": "NY", "arrdate": 20545.0, "depdate": 20550.0,
           "i94mode": 1.0, "matflag": "M", "entdepa": "G", "entdepd": "O", "dtaddto": "10012016", "dtadfile": "20160401",
           "occup": "STU", "count": 1.0}
    return row | changes


def table(spark, rows):
    schema = ", ".join(f"{k} {'double' if isinstance(v, float) else 'string'}" for k, v in rows[0].items())
    return spark.createDataFrame(rows, schema)


def test_flags_dates_and_missing_values(spark):
    rows = [arrival(), arrival(), arrival(cicid=2.0, entdepa="5", entdepd=None), arrival(cicid=3.0, i94addr=None),
            arrival(cicid=4.0, dtaddto="D/S"), arrival(cicid=5.0, dtaddto="02302016")]
    got = {r["cic_id"]: r for r in immigration_fact(table(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 4]
    assert (got[1]["entdepa_code"], got[1]["entdepd_code"], str(got[1]["arrival_date"])) == (1, 1, "2016-04-01")
    assert (got[2]["entdepa_code"], got[2]["entdepd_code"]) == (None, 17)
    assert str(got[4]["dtaddto"]) == "1900-01-01"


def test_dropped_records_name_their_missing_columns(spark):
    rows = [arrival(), arrival(cicid=2.0, entdepa="?"), arrival(cicid=3.0, i94addr=None, dtaddto="02302016"), arrival(cicid=4.0, occup=None)]
    found = immigration_fact_rejects(table(spark, rows)).orderBy("cic_id").collect()
    assert [(r["cic_id"], r["missing"], r["unreadable"]) for r in found] == [
        (3, ["state_code", "dtaddto"], ["dtaddto"]), (4, ["occup"], [])]


def test_stays_by_citizenship(spark):
    stay = lambda n, **changes: arrival(cicid=n) | {"i94cit": 101.0, "source_file": "a"} | changes
    rows = [stay(1.0), stay(1.0), stay(2.0, dtaddto="04022016"), stay(3.0, depdate=None), stay(4.0, dtaddto="D/S"),
            stay(5.0, i94cit=None, dtaddto="02302016", depdate=None)]
    countries = spark.createDataFrame([(101, "ALBANIA")], "code int, country string")
    found = {tuple(r) for r in stay_compliance_by_country(table(spark, rows), countries).collect()}
    assert found == {(101, "ALBANIA", 4, 1, 1, 1, 1), (None, None, 1, 0, 0, 0, 1)}
