"""Column helpers: text cleaning, epoch text, service times."""

import datetime as dt

from pyspark.sql import functions as F

from citylake.functions.text import sanitize
from citylake.functions.times import clock_seconds, iso_text_epoch_millis, service_day_instant


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_sanitize_cases(spark):
    cases = {
        None: "",
        "": "",
        "see a.ca/news today": "see a.ca ews today",
        "line\nbreak": "linebreak",
        "  Brûlé   café  ": "Brûlé café",
        "emoji ✅ ok": "emoji ok",
        "keep ./[]:(),;{}-_=+$%* here": "keep ./[]:(),;{}-_=+$%* here",
        "tab\there": "tabhere",
        "drop #@!?": "drop",
    }
    for raw, want in cases.items():
        assert _one(spark, sanitize(F.col("s")), raw) == want, raw


def test_iso_epoch_millis(spark):
    cases = {
        "2024-01-15": 1705276800000,
        "2024-01-15T10:00:00": 1705312800000,
        "2024-01-15 10:00:00.987654": 1705312800000,
        "2024-01-15T10:00:00Z": 1705312800000,
        "2024-01-15T10:00:00+01:00": 1705309200000,
        "2024-01-15T10:00:00-05:30": 1705332600000,
        "2024-02-30": None,
        "15/01/2024": None,
        "": None,
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, iso_text_epoch_millis(F.col("s")), raw) == want, raw


def test_clock_seconds(spark):
    assert _one(spark, clock_seconds(F.col("s")), "5:10:00") == 18600
    assert _one(spark, clock_seconds(F.col("s")), "25:10:00") == 90600
    assert _one(spark, clock_seconds(F.col("s")), "12:61:00") is None
    assert _one(spark, clock_seconds(F.col("s")), "bad") is None


def test_service_day_instant_across_clock_change(spark):
    # 2024-03-10 is the spring-forward day in US/Eastern: noon is 16:00 UTC, so the day starts at 04:00 UTC.
    got = _one(spark, service_day_instant(F.col("d"), F.lit(3600), "US/Eastern"), dt.date(2024, 3, 10), "d date")
    assert got == dt.datetime(2024, 3, 10, 5, 0)
    got = _one(spark, service_day_instant(F.col("d"), F.lit(0), "US/Eastern"), dt.date(2024, 1, 15), "d date")
    assert got == dt.datetime(2024, 1, 15, 5, 0)


def test_distances_must_be_decimal_numbers(spark):
    from citylake.sources.gtfs import parse_sql

    texts = ["1.5", " 2 ", "-.5", "3.", "1e2", "NaN", "Infinity", "1d", "1.5f", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = [r[0] for r in rows.orderBy("i").selectExpr(parse_sql("d", "float")).collect()]
    assert got == [1.5, 2.0, -0.5, 3.0, 100.0] + [None] * 6
