"""Column expressions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimforge import functions as fx


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_epoch_millis_keeps_milliseconds_in_utc(spark):
    assert one(spark, fx.from_epoch_millis("v"), 1541106106796, "v bigint") == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert one(spark, fx.from_epoch_whole_seconds("v"), 1541106106796, "v bigint") == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_weekday_styles(spark):
    t = fx.from_epoch_millis("v")
    assert one(spark, fx.weekday(t, "monday0"), 1541106106796, "v bigint") == 3
    assert one(spark, fx.weekday(t, "sunday0"), 1541106106796, "v bigint") == 4
    assert one(spark, fx.weekday(t, "abbrev"), 1541106106796, "v bigint") == "Thu"


def test_iso_week_at_year_end(spark):
    row = spark.createDataFrame([(dt.datetime(2018, 12, 31, 12),)], "t timestamp").select(*fx.calendar_parts("t")).first()
    assert (row["week"], row["year"], row["weekday"]) == (1, 2018, 0)


def test_sas_days(spark):
    assert one(spark, fx.from_sas_days("v"), 20566.0, "v double") == dt.date(2016, 4, 22)
    assert one(spark, fx.from_sas_days("v"), None, "v double") is None


def test_eight_digit_dates_and_sentinel(spark):
    parse = lambda c: fx.parse_date(fx.replace_sentinel(c, "D/S", "01011900"), "MMddyyyy")
    assert one(spark, parse(F.col("v")), "D/S") == dt.date(1900, 1, 1)
    assert one(spark, parse(F.col("v")), "02302016") is None
    assert one(spark, parse(F.col("v")), "183") is None
    assert one(spark, parse(F.col("v")), "0229201") is None
    assert one(spark, parse(F.col("v")), "") is None
    assert one(spark, fx.parse_date("v", "yyyyMMdd"), "20160422") == dt.date(2016, 4, 22)


def test_signed_coordinates(spark):
    assert one(spark, fx.signed_coordinate("v"), "32.95N") == 32.95
    assert one(spark, fx.signed_coordinate("v"), "100.53W") == -100.53
    assert one(spark, fx.signed_coordinate("v"), "0.5S") == -0.5
    assert one(spark, fx.signed_coordinate("v"), "x") is None


def test_split_past_the_end_is_null(spark):
    assert one(spark, fx.split_field("v", ",", 1), "-100.5") is None
    assert one(spark, fx.split_field("v", ",", 1), "-100.5, 30.2") == " 30.2"


def test_rounding_is_half_away_from_zero_on_the_text(spark):
    assert one(spark, fx.round_coordinate("v"), "1.005") == 1.01
    assert one(spark, fx.round_coordinate("v"), "-1.005") == -1.01
    assert one(spark, fx.round_coordinate("v"), " 2.344 ") == 2.34
    assert one(spark, fx.round_coordinate("v"), "abc") is None


def test_blank_to_null_and_width(spark):
    assert one(spark, fx.blank_to_null("v"), " \t ") is None
    assert one(spark, fx.blank_to_null("v"), " a ") == " a "
    assert one(spark, fx.truncate_to_width("v", 3), "ÉéÉé") == "ÉéÉ"


def test_recode_and_encode(spark):
    assert one(spark, fx.recode("v", {"a": "1"}), "a") == "1"
    assert one(spark, fx.recode("v", {"a": "1"}), "b") == "b"
    assert one(spark, fx.encode_list("v", ["x", "y"]), "y") == 2
    assert one(spark, fx.encode_list("v", ["x", "y"]), "z") is None


def test_hash_key_and_user_id(spark):
    import hashlib
    got = one(spark, fx.hash_key(F.lit(7), F.col("v")), "2018-11-01 21:01:46")
    assert got == hashlib.md5(b"7|2018-11-01 21:01:46").hexdigest()
    assert one(spark, fx.user_id("v"), "") is None
    assert one(spark, fx.user_id("v"), "42") == 42


def test_name_key_null_if_any_part_null(spark):
    df = spark.createDataFrame([("Portland", "OR"), ("Bend", None)], "c string, s string")
    assert [r["k"] for r in df.select(fx.name_key("c", "s").alias("k")).collect()] == ["PORTLANDOR", None]
