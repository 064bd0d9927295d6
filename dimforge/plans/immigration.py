"""The international-arrivals model: one fact, thirteen dimensions, three label tables.

Inputs are monthly arrival records (SAS-style doubles and text), airports,
monthly city temperatures, city demographics and the value-label script.
Numbers that arrive as text or doubles are typed here: ids, years and codes
become integers, measures become doubles, and day counts become dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import (
    encode_list, from_sas_days, name_key, parse_date, region_suffix, replace_sentinel,
    round_coordinate, signed_coordinate, split_field, to_number, year_month_from_text,
)
from dimforge.operators.relational import require_not_null, surrogate_id

# Arrival flags coded 1, 2, 3, ... in this order; a missing flag takes the next code.
ARRIVAL_FLAGS = ["G", "Z", "T", "O", "P", "A", "K", "U", "H", "F", "B", "M", "N", "Q", "J", "R", "I"]
# Departure flags coded 1, 2, 3, ... in this order; a missing flag takes the next code.
DEPARTURE_FLAGS = ["O", "R", "K", "N", "D", "I", "Q", "J", "W", "L", "M", "V", "T", "Y", "Z", "G"]
# Visa types by category: 1 business, 2 pleasure, 3 student.
VISA_CATEGORIES = {
    1: ["B1", "E1", "E2", "GMB", "I", "I1", "WB"],
    2: ["B2", "CP", "CPL", "GMT", "SBP", "WT"],
    3: ["F1", "F2", "M1", "M2"],
}
# Airport types coded 1, 2, 3, ... in this order.
AIRPORT_TYPES = ["closed", "small_airport", "medium_airport", "large_airport", "heliport",
                 "seaplane_base", "balloonport"]
# Race names coded 1, 2, 3, ... in this order.
RACES = ["Hispanic or Latino", "White", "Asian", "Black or African-American",
         "American Indian and Alaska Native"]

COUNTRY = "United States"
SAS_NO_DATE = "D/S"
SAS_NO_DATE_AS = "01011900"

# Arrival columns that identify one arrival row of the fact.
FACT_SOURCE_COLUMNS = ["cicid", "i94yr", "i94mon", "i94port", "i94addr", "arrdate", "depdate",
                       "i94mode", "matflag", "entdepa", "entdepd", "dtaddto", "dtadfile", "occup", "count"]
FACT_COLUMNS = ["cic_id", "year", "month", "city_code", "state_code", "arrival_date", "departure_date",
                "mode", "country", "matflag", "entdepa_code", "entdepd_code", "dtaddto", "dtadfile",
                "occup", "count", "immigration_id"]
AIRPORT_COLUMNS = ["ident", "airport_type_code", "airport_name", "elevation_ft", "city", "iata_code",
                   "airport_longitude", "airport_latitude"]
TEMPERATURE_USA_COLUMNS = ["date", "avg_temp", "avg_temp_var", "city", "country", "year", "month"]
POPULATION_COLUMNS = ["idx", "city", "state_code", "male_pop", "female_pop", "num_vetarans",
                      "foreign_born", "median_age", "avg_household_size"]


def _flag_code(flag: str, flags: list[str]) -> Column:
    """A flag letter's code; a missing flag takes the code after the list, and any other text has none."""
    return F.when(F.col(flag).isNull(), F.lit(len(flags) + 1)).otherwise(encode_list(F.col(flag), flags))


def _fact_values() -> dict[str, tuple[str | None, Column]]:
    """Each column of the fact: the arrival column it comes from, and its value."""
    until = replace_sentinel("dtaddto", SAS_NO_DATE, SAS_NO_DATE_AS)
    return {
        "cic_id": ("cicid", F.col("cicid").try_cast("bigint")),
        "year": ("i94yr", F.col("i94yr").try_cast("int")),
        "month": ("i94mon", F.col("i94mon").try_cast("int")),
        "city_code": ("i94port", F.col("i94port")),
        "state_code": ("i94addr", F.col("i94addr")),
        "arrival_date": ("arrdate", from_sas_days("arrdate")),
        "departure_date": ("depdate", from_sas_days("depdate")),
        "mode": ("i94mode", F.col("i94mode").try_cast("int")),
        "country": (None, F.lit(COUNTRY)),
        "matflag": ("matflag", F.col("matflag")),
        "entdepa_code": ("entdepa", _flag_code("entdepa", ARRIVAL_FLAGS)),
        "entdepd_code": ("entdepd", _flag_code("entdepd", DEPARTURE_FLAGS)),
        "dtaddto": ("dtaddto", parse_date(until, "MMddyyyy")),
        "dtadfile": ("dtadfile", parse_date("dtadfile", "yyyyMMdd")),
        "occup": ("occup", F.col("occup")),
        "count": ("count", F.col("count").try_cast("int")),
    }


def _required(required: list[str] | None) -> list[str]:
    """Columns whose absence drops a row: flag codes never do."""
    return [c for c in (required or FACT_COLUMNS) if c not in ("entdepa_code", "entdepd_code", "immigration_id")]


def immigration_fact(arrivals: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Distinct arrival records with dates, coded flags and a generated id.

    Rows with a null in any ``required`` output column (default: all) are dropped. A flag outside the
    code list has a null code, which never drops its row.
    """
    distinct = arrivals.select(*FACT_SOURCE_COLUMNS).distinct()
    typed = distinct.select(*[value.alias(name) for name, (_, value) in _fact_values().items()])
    return surrogate_id(require_not_null(typed, _required(required)), "immigration_id").select(*FACT_COLUMNS)


def immigration_fact_rejects(arrivals: DataFrame) -> DataFrame:
    """Distinct arrival records that the fact drops, with the columns that are missing and those unreadable.

    ``missing`` names the fact's columns that are null; ``unreadable`` those of them whose source has a value.
    """
    distinct = arrivals.select(*FACT_SOURCE_COLUMNS).distinct()
    values = _fact_values()
    checked = [(name, *values[name]) for name in _required(None) if values[name][0]]
    named = lambda found: F.array_compact(F.array(*[F.when(when, F.lit(name)) for name, when in found]))
    return distinct.select(
        *[values[c][1].alias(c) for c in ("cic_id", "year", "month", "city_code")],
        named([(name, value.isNull()) for name, _, value in checked]).alias("missing"),
        named([(name, value.isNull() & F.col(source).isNotNull()) for name, source, value in checked]).alias("unreadable"),
    ).where(F.size("missing") > 0)


def immigration_airline_dim(arrivals: DataFrame) -> DataFrame:
    """Distinct flight details per arrival record, with a generated id."""
    d = arrivals.select("cicid", "airline", "admnum", "fltno", "visatype", "visapost").distinct()
    out = d.select(F.col("cicid").try_cast("bigint").alias("cic_id"), "airline",
                   F.col("admnum").try_cast("bigint").alias("admin_num"),
                   F.col("fltno").alias("flight_number"), F.col("visatype").alias("visa_type"), "visapost")
    return surrogate_id(out, "immigration_airline_id")


def immigration_personal_dim(arrivals: DataFrame) -> DataFrame:
    """Distinct traveller details per arrival record, with a generated id.

    ``i94cit`` is the country of citizenship and ``i94res`` that of residence.
    """
    d = arrivals.select("cicid", "i94cit", "i94res", "biryear", "gender", "insnum").distinct()
    out = d.select(F.col("cicid").try_cast("bigint").alias("cic_id"),
                   F.col("i94res").try_cast("int").alias("country_residence"),
                   F.col("i94cit").try_cast("int").alias("country_citizenship"),
                   F.col("biryear").try_cast("int").alias("birth_year"),
                   "gender", F.col("insnum").alias("ins_num"))
    return surrogate_id(out, "immi_personal_id")


def _literal(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A code table from literal rows, as one partition (it is tiny, so one file)."""
    return spark.createDataFrame(rows, ddl).coalesce(1)


def arrival_flag_dim(spark: SparkSession) -> DataFrame:
    """Arrival flag codes; the last code stands for a missing flag (text ``'null'``)."""
    rows = [(i, f) for i, f in enumerate(ARRIVAL_FLAGS, 1)] + [(len(ARRIVAL_FLAGS) + 1, "null")]
    return _literal(spark, rows, "code int, entdepa string")


def departure_flag_dim(spark: SparkSession) -> DataFrame:
    """Departure flag codes; the last code stands for a missing flag (text ``'null'``)."""
    rows = [(i, f) for i, f in enumerate(DEPARTURE_FLAGS, 1)] + [(len(DEPARTURE_FLAGS) + 1, "null")]
    return _literal(spark, rows, "code int, entdepd string")


def visa_dim(spark: SparkSession) -> DataFrame:
    """Visa types and their category."""
    rows = [(v, cat) for cat, types in VISA_CATEGORIES.items() for v in types]
    return _literal(spark, rows, "visa_type string, visa int")


def airport_type_dim(spark: SparkSession) -> DataFrame:
    """Airport type codes."""
    return _literal(spark, [(i, t) for i, t in enumerate(AIRPORT_TYPES, 1)], "code int, airport_type string")


def race_dim(spark: SparkSession) -> DataFrame:
    """Race codes."""
    return _literal(spark, [(i, r) for i, r in enumerate(RACES, 1)], "race_code int, race_type string")


def airport_city_state(airports: DataFrame) -> DataFrame:
    """Upper-cased city, state code and a constant country, one row per airport."""
    return airports.select(F.upper("municipality").alias("city"),
                           region_suffix("iso_region").alias("state_code"),
                           F.lit(COUNTRY).alias("country"))


def airport_dim(airports: DataFrame) -> DataFrame:
    """Airports with coded type, integer elevation, upper-cased city and rounded coordinates."""
    coords = F.col("coordinates")
    comma = F.instr(coords, ",")
    longitude = split_field(coords, ",", 0)
    latitude = F.when(comma > 0, F.substring(coords, comma + F.lit(1), F.length(coords)))
    return airports.select(
        "ident",
        encode_list(F.col("type"), AIRPORT_TYPES).cast("int").alias("airport_type_code"),
        F.col("name").alias("airport_name"),
        F.trim("elevation_ft").try_cast("int").alias("elevation_ft"),
        F.upper("municipality").alias("city"),
        "iata_code",
        round_coordinate(longitude).alias("airport_longitude"),
        round_coordinate(latitude).alias("airport_latitude"),
    )


def _usa(temps: DataFrame) -> DataFrame:
    return temps.where(F.col("Country") == F.lit(COUNTRY))


def temperature_city_dim(temps: DataFrame) -> DataFrame:
    """Distinct US temperature cities with signed decimal coordinates."""
    return (_usa(temps)
            .select(F.upper("City").alias("city"),
                    signed_coordinate("Latitude").alias("latitude"),
                    signed_coordinate("Longitude").alias("longitude"))
            .distinct())


def temperature_usa_dim(temps: DataFrame) -> DataFrame:
    """Distinct monthly US readings with typed values, year and month."""
    d = _usa(temps).select("dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country").distinct()
    year, month = year_month_from_text("dt")
    return d.select(
        F.try_to_date("dt", "yyyy-MM-dd").alias("date"),
        to_number("AverageTemperature").alias("avg_temp"),
        to_number("AverageTemperatureUncertainty").alias("avg_temp_var"),
        F.upper("City").alias("city"),
        F.col("Country").alias("country"),
        year.alias("year"), month.alias("month"),
    )


def city_race_bridge(demographics: DataFrame) -> DataFrame:
    """City-and-state key to race code, one row per demographics row."""
    return demographics.select(name_key("City", "StateCode").alias("idx"),
                               encode_list(F.col("Race"), RACES).cast("int").alias("race_code"))


def city_population_dim(demographics: DataFrame) -> DataFrame:
    """Distinct city-level figures, which collapses the per-race rows of a city."""
    d = demographics.select("City", "StateCode", "MalePopulation", "FemalePopulation", "NumberOfVeterans",
                            "ForeignBorn", "MedianAge", "AverageHouseholdSize").distinct()

    def whole(c):
        return F.trim(c).try_cast("bigint")

    return d.select(
        name_key("City", "StateCode").alias("idx"),
        F.upper("City").alias("city"),
        F.col("StateCode").alias("state_code"),
        whole("MalePopulation").alias("male_pop"),
        whole("FemalePopulation").alias("female_pop"),
        whole("NumberOfVeterans").alias("num_vetarans"),
        whole("ForeignBorn").alias("foreign_born"),
        to_number("MedianAge").alias("median_age"),
        to_number("AverageHouseholdSize").alias("avg_household_size"),
    )


def one_per_code(labels: DataFrame, code: str) -> DataFrame:
    """Label rows reduced to one per code (the smallest label), so joins on the code never fan out."""
    others = [c for c in labels.columns if c != code]
    picked = labels.groupBy(code).agg(F.min(F.struct(*others)).alias("_v"))
    return picked.select(code, *[F.col(f"_v.{c}").alias(c) for c in others])

