"""Nearest stations and latest observations, against plain searches and hand-written rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from citylake.operators import nearby
from citylake.operators.feeds import punctuality_by_weather
from citylake.operators.nearby import latest_before, nearest_station


def angle(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("spread", [0.5, 20, 180])
def test_nearest_station_equals_a_search_of_all(spark, spread):
    rng = random.Random(spread)

    def place():
        return rng.uniform(-spread, spread), rng.uniform(-spread / 2, spread / 2)

    points, stations = [place() for _ in range(60)] + [(179.9, 0.0), (-179.9, 89.0)], [place() for _ in range(25)] + [(-179.95, 0.1)]
    got = nearest_station(
        spark.createDataFrame(points, "lon double, lat double"),
        spark.createDataFrame([(i, *s) for i, s in enumerate(stations)], "station_id long, lon double, lat double"),
    )
    want = {p: min(range(len(stations)), key=lambda i: (angle(p, stations[i]), i)) for p in points}
    assert {(r["lon"], r["lat"]): r["station_id"] for r in got.collect()} == want


def test_a_point_meets_few_of_many_stations(spark, monkeypatch):
    """2,500 stations in one town: only those around a point are compared with it."""
    met, original = [], nearby.first_per_group
    monkeypatch.setattr(nearby, "first_per_group", lambda df, *args: met.append(df.count()) or original(df, *args))
    grid = spark.range(2500).selectExpr("id as station_id", "-79.5 + (id % 50) / 100D as lon", "43.5 + floor(id / 50) / 100D as lat")
    got = nearest_station(grid.selectExpr("lon + 0.001 as lon", "lat + 0.001 as lat"), grid)
    assert got.count() == got.select("station_id").distinct().count() == 2500 and sum(met) < 2500 * 200


def test_stations_at_one_place_go_by_id(spark):
    stations = spark.createDataFrame([(7, 1.0, 1.0), (3, 1.0, 1.0)], "station_id long, lon double, lat double")
    points = spark.createDataFrame([(1.0, 1.2), (1.0, 1.2), (None, 1.0)], "lon double, lat double")
    assert [tuple(r) for r in nearest_station(points, stations).collect()] == [(1.0, 1.2, 3)]


def test_latest_before(spark):
    seen = spark.createDataFrame([("a", 0, 1), ("a", 9_000, 2), ("a", 9_000, 0), ("a", 20_000, 5)], "k string, dt long, v int")
    asked = [("a", 9_000), ("a", 8_999), ("a", 10_800), ("a", 10_801), ("a", 19_800), ("a", 19_801), ("a", -1), ("b", 9_000), (None, 9_000)]
    rows = latest_before(spark.createDataFrame(asked, "k string, at long"), seen, "k", "at", "v", within=10_800)
    got = {(r["k"], r["at"]): r["v"] for r in rows.collect()}
    assert [got[a] for a in asked] == [2, 1, 2, 2, 2, None, None, None, None]


def test_punctuality_by_weather(spark):
    # Two stations beside each other: it snowed at the nearer one at 10:00 and was dry there from 12:00 on.
    history = spark.createDataFrame([
        ("5", "s", 10, "delayed", "10:00:00"), ("5", "s", 0, "on-time", "11:59:59"), ("5", "s", 2, "on-time", "12:00:00"),
        ("5", "s", 4, "on-time", "15:00:01"), ("5", "nowhere", 6, "delayed", "10:00:00"), ("5", "s", None, None, "10:00:00"),
    ], "route_id string, stop_tag string, delay_minutes long, delay_category string, at string").withColumn(
        "predicted_at", F.expr("timestamp('2024-01-15 ' || at)"))
    stops = spark.createDataFrame([("s", "-79.38", " 43.65"), ("nowhere", "n/a", "43.65")], "tag string, longitude string, latitude string")
    noon = 1_705_320_000
    wet = "struct<oneHour: double>"
    replies = spark.createDataFrame([
        (1, noon - 7200, (-79.4, 43.65), (1.0,), (2.0,)), (1, noon - 7200, (-79.4, 43.65), (1.0,), None), (1, noon, (-79.4, 43.65), None, None),
        (2, noon - 7200, (-79.9, 43.65), (3.0,), None),
    ], f"id long, dt long, coord struct<lon: double, lat: double>, rain {wet}, snow {wet}")
    got = {r["conditions"]: tuple(r)[2:] for r in punctuality_by_weather(history, stops, replies).collect()}
    assert got == {"snow": (2, 5.0, 0.5), "dry": (1, 2.0, 0.0), "unknown": (2, 5.0, 0.5)}
