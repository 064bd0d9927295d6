"""Arrival reports and the sample joins between the arrival-model tables.

Code tables from the label script are small and do not grow with the data, so
they are reduced to one row per code and broadcast; joins between data-sized
tables are left to adaptive execution, which broadcasts a side only once its
runtime size is known to be small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import encode, from_sas_days, parse_date, strip_space
from dimforge.plans.immigration import FACT_COLUMNS, one_per_code

# Rank error allowed to the stay-length quantile sketch is 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10000

# Arrival rows equal in these columns are delivered copies of one record.
RECORD_KEY = ["cicid", "source_file"]


def distinct_records(arrivals: DataFrame, columns: list[str]) -> DataFrame:
    """One row per arrival record, keeping only ``columns``.

    Repeated deliveries of a record are identical rows that share
    ``RECORD_KEY``, so deduplicating the record key together with the needed
    columns equals a whole-row dedup followed by the projection, while the
    shuffle carries only those columns.
    """
    return arrivals.select(*dict.fromkeys([*RECORD_KEY, *columns])).distinct()


def arrivals_by_state_month(arrivals: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals and arrivals with a departure date per state code and month, with the state's name."""
    counted = (distinct_records(arrivals, ["i94addr", "i94mon", "depdate"])
               .groupBy(F.col("i94addr").alias("state_code"), F.col("i94mon").try_cast("int").alias("month"))
               .agg(F.count(F.lit(1)).alias("arrivals"), F.count("depdate").alias("with_departure")))
    names = one_per_code(states, "abbr_code")
    joined = counted.join(F.broadcast(names), counted["state_code"] == names["abbr_code"], "left")
    return joined.select("state_code", "month", "state", "arrivals", "with_departure")


def arrival_city_climate(arrivals: DataFrame, ports: DataFrame, temperature_usa: DataFrame) -> DataFrame:
    """Arrivals per port city and month beside the city's mean temperature for that calendar month.

    Arrivals are counted per port and month before the label join, so only one
    row per port and month meets the code table; ports sharing a city name are
    then pooled.
    """
    per_port = (distinct_records(arrivals, ["i94port", "i94mon"])
                .groupBy("i94port", F.col("i94mon").try_cast("int").alias("month"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    labels = one_per_code(ports, "abbr_code")
    per_city = (per_port.join(F.broadcast(labels), per_port["i94port"] == labels["abbr_code"])
                        .groupBy("city", "month").agg(F.sum("arrivals").alias("arrivals")))
    climate = (temperature_usa.groupBy(F.col("city").alias("t_city"), F.col("month").alias("t_month"))
                              .agg(F.avg("avg_temp").alias("mean_temp")))
    joined = per_city.join(climate, (per_city["city"] == climate["t_city"]) &
                           (per_city["month"] == climate["t_month"]), "left")
    return joined.select("city", "month", F.col("arrivals").cast("bigint"), "mean_temp")


def stay_compliance_by_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Per citizenship, departures by the admitted-until date, after it, missing, and stays without such a date."""
    until, left = parse_date("dtaddto", "MMddyyyy"), from_sas_days("depdate")
    counted = (distinct_records(arrivals, ["i94cit", "dtaddto", "depdate"])
               .select(F.col("i94cit").try_cast("int").alias("citizenship"), until.alias("until"), left.alias("left"))
               .groupBy("citizenship")
               .agg(F.count("*").alias("arrivals"), F.count_if(F.col("left") <= F.col("until")).alias("on_time"),
                    F.count_if(F.col("left") > F.col("until")).alias("late"),
                    F.count_if(F.col("until").isNotNull() & F.col("left").isNull()).alias("no_departure"),
                    F.count_if(F.col("until").isNull()).alias("open_ended")))
    names = one_per_code(countries, "code")
    return (counted.join(F.broadcast(names), counted["citizenship"] == names["code"], "left")
                   .select("citizenship", "country", "arrivals", "on_time", "late", "no_departure", "open_ended"))


def approx_stay_quantiles(arrivals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact record count and approximate median and 90th percentile stay per visa category."""
    stays = (distinct_records(arrivals, ["i94visa", "arrdate", "depdate"])
             .where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() &
                    (F.col("depdate") >= F.col("arrdate")))
             .select(F.col("i94visa").try_cast("int").alias("visa"),
                     (F.col("depdate") - F.col("arrdate")).alias("stay")))
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return (stays.groupBy("visa")
                 .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
                 .select("visa", "records", F.col("q")[0].cast("double").alias("p50_stay"),
                         F.col("q")[1].cast("double").alias("p90_stay")))


def temperature_airport_join(temperature_usa: DataFrame, airports: DataFrame) -> DataFrame:
    """Every US temperature reading with every airport of the same upper-cased city (many-to-many)."""
    a = airports.withColumnRenamed("city", "airport_city")
    joined = temperature_usa.join(a, temperature_usa["city"] == a["airport_city"])
    return joined.select(*temperature_usa.columns, "ident", "airport_type_code", "airport_name",
                         "elevation_ft", "airport_city", "iata_code", "airport_longitude", "airport_latitude")


def airport_state_port_join(city_state: DataFrame, ports: DataFrame) -> DataFrame:
    """Distinct airport city and state rows with the port codes of the same city name."""
    p = ports.select(F.col("city").alias("p_city"), "abbr_code")
    joined = city_state.join(p, city_state["city"] == p["p_city"])
    return joined.select("city", "state_code", "country", "abbr_code").distinct()


def airport_port_join(airports: DataFrame, ports: DataFrame) -> DataFrame:
    """Distinct airports with the port codes of the same city name."""
    p = ports.select(F.col("city").alias("p_city"), "abbr_code")
    joined = airports.join(p, airports["city"] == p["p_city"])
    return joined.select("city", "ident", "airport_type_code", "airport_name", "elevation_ft", "iata_code",
                         "airport_longitude", "airport_latitude", "abbr_code").distinct()


def arrival_port_join(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Fact rows with the city of their port of entry; arrivals at unlabelled ports drop.

    Fact rows are unique by ``immigration_id`` and the labels are reduced to one
    per code, so the join cannot produce repeated rows and needs no dedup
    shuffle of the fact.
    """
    labels = one_per_code(ports.select("abbr_code", "city"), "abbr_code")
    joined = fact.join(F.broadcast(labels), fact["city_code"] == labels["abbr_code"])
    return joined.select(*FACT_COLUMNS, "city")


def arrival_port_location_join(arrival_ports: DataFrame, temperature_cities: DataFrame) -> DataFrame:
    """Arrivals with the coordinates of their port city, one row per coordinate pair.

    Temperature cities are distinct (city, latitude, longitude) rows, so each
    (arrival, coordinate pair) appears once without a dedup shuffle.
    """
    t = temperature_cities.select(F.col("city").alias("t_city"), "latitude", "longitude")
    joined = arrival_ports.join(t, arrival_ports["city"] == t["t_city"])
    return joined.select("city", *FACT_COLUMNS, "latitude", "longitude")


def location_population_join(temperature_cities: DataFrame, population: DataFrame) -> DataFrame:
    """Temperature city coordinates with the population figures of cities of the same name."""
    p = population.withColumnRenamed("city", "p_city")
    joined = temperature_cities.join(p, temperature_cities["city"] == p["p_city"])
    return joined.select("city", "latitude", "longitude", "idx", "state_code", "male_pop", "female_pop",
                         "num_vetarans", "foreign_born", "median_age", "avg_household_size").distinct()


def visitors_present_by_day(arrivals: DataFrame) -> DataFrame:
    """Per state and day: visitors who arrive, leave and are present, and those present without a departure date.

    Days run from the first to the last arrival of any state.  Records that depart before they arrive are left out.
    """
    stays = distinct_records(arrivals, ["i94addr", "arrdate", "depdate"]).select(F.col("i94addr").alias("state_code"), from_sas_days("arrdate").alias("arrive"),
                                       from_sas_days("depdate").alias("depart")).where("depart is null or depart >= arrive")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    counts = ["arrivals", "departures", "no_departure"]
    event = lambda day, *values: F.struct(day.alias("day"), *[v.alias(c) for c, v in zip(counts, values)])
    came = event(F.col("arrive"), one, zero, F.col("depart").isNull().cast("long"))
    events = stays.select("state_code", F.explode(F.array(came, event(F.col("depart"), zero, one, zero))).alias("e")).select("state_code", "e.*")
    span = stays.agg(F.min("arrive").alias("first"), F.max("arrive").alias("last"))
    days = stays.select("state_code").distinct().crossJoin(span.select(F.explode(F.sequence("first", "last")).alias("day")))
    # A row of zeros for every state and day takes the place of a join, which would lose the state that is null.
    summed = (events.groupBy("state_code", "day").agg(*[F.sum(c).alias(c) for c in counts])
                    .withColumn("asked", F.lit(False)).union(days.select("state_code", "day", zero, zero, zero, F.lit(True)))
                    .groupBy("state_code", "day").agg(*[F.sum(c).alias(c) for c in counts], F.max("asked").alias("asked")).where("asked"))
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.sum(F.col("arrivals") - F.col("departures")).over(so_far) + F.col("departures")
    return summed.select("state_code", "day", "arrivals", "departures", present.alias("present"),
                         F.sum("no_departure").over(so_far).alias("no_departure"))


VISA_NAMES = {1: "Business", 2: "Pleasure", 3: "Student"}


def arrivals_enriched(arrivals: DataFrame, countries: DataFrame, ports: DataFrame, states: DataFrame, modes: DataFrame) -> DataFrame:
    """One row per arrival record with its codes spelled out; a code without a label gives null."""
    rows = arrivals.dropDuplicates(RECORD_KEY)
    labels = {"citizenship": (countries, "code", "country", "i94cit"), "residence": (countries, "code", "country", "i94res"),
              "port_city": (ports, "abbr_code", "city", "i94port"), "state": (states, "abbr_code", "state", "i94addr"),
              "travel_mode": (modes, "code", "mode", "i94mode")}
    for name, (table, code, label, source) in labels.items():
        table = one_per_code(table, code).select(F.col(code).cast(rows.schema[source].dataType).alias(f"_{name}"), F.col(label).alias(name))
        rows = rows.join(table, F.col(source) == F.col(f"_{name}"), "left").drop(f"_{name}")
    return rows.select(
        F.col("cicid").cast("long").alias("cic_id"), "source_file", from_sas_days("arrdate").alias("arrival_date"),
        from_sas_days("depdate").alias("departure_date"), *labels, encode(F.col("i94visa"), {float(c): n for c, n in VISA_NAMES.items()}).alias("visa_category"),
        F.col("visatype").alias("visa_type"), "airline", F.col("fltno").alias("flight_number"), "gender", F.col("i94bir").try_cast("int").alias("age"))


def port_city_profile(arrivals: DataFrame, ports: DataFrame, demographics: DataFrame, airports: DataFrame) -> DataFrame:
    """Each port with its arrivals, and the residents and airports of its city; ``ports`` hold a ``code`` and a ``label``."""
    comma = F.contains("label", F.lit(","))
    named = one_per_code(ports.select("code", "label"), "code").select(
        F.col("code").alias("abbr_code"), F.upper(strip_space(F.substring_index("label", ",", 1))).alias("city"),
        F.when(comma, F.upper(strip_space(F.substring_index("label", ",", -1)))).alias("state_code"))
    counted = distinct_records(arrivals, ["i94port"]).groupBy(F.col("i94port").alias("abbr_code")).agg(F.count("*").alias("arrivals"))
    whole = lambda c: F.max(F.trim(c).try_cast("bigint"))
    people = demographics.groupBy(F.upper("City").alias("city"), F.upper("StateCode").alias("state_code")).agg(
        whole("TotalPopulation").alias("population"), whole("ForeignBorn").alias("foreign_born"))
    fields = airports.where(F.col("iso_region").startswith("US-")).groupBy(
        F.upper("municipality").alias("city"), F.upper(F.substring("iso_region", 4, 100)).alias("state_code")).agg(F.count("*").alias("airports"))
    found = named.join(counted, "abbr_code", "left").join(people, ["city", "state_code"], "left").join(fields, ["city", "state_code"], "left")
    return found.select("abbr_code", "city", "state_code", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
                        "population", "foreign_born", F.coalesce("airports", F.lit(0)).cast("long").alias("airports"))
