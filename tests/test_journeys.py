"""Earliest arrivals against a plain search over made-up trips."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citylake.operators.journeys import earliest_arrivals, running_calls

DAY = dt.datetime(2024, 1, 15)


def plain_search(calls, stations, origin, start):
    reached = {origin: start}
    while True:
        after = dict(reached)
        for stop, at in reached.items():
            for other, place in stations.items():
                if place is not None and place == stations[stop]:
                    after[other] = min(at, after.get(other, at))
        for trip, stop, sequence, _, board in calls:
            if board is None or reached.get(stop, dt.datetime.max) > board:
                continue
            for trip2, stop2, sequence2, alight, _ in calls:
                if trip2 == trip and sequence2 > sequence and alight is not None and alight >= board:
                    after[stop2] = min(alight, after.get(stop2, alight))
        if after == reached:
            return reached
        reached = after


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    stations = {f"s{i}": rng.choice([None, "A", "B", None]) for i in range(20)}
    calls = []
    for trip in range(25):
        at = DAY + dt.timedelta(minutes=rng.randrange(300))
        for sequence in range(rng.randrange(2, 7)):
            at += dt.timedelta(minutes=rng.randrange(-2, 15))
            calls.append((f"t{trip}", f"s{rng.randrange(20)}", sequence, rng.choice([at, at, None]), rng.choice([at + dt.timedelta(minutes=1)] * 4 + [None])))
    got = earliest_arrivals(
        spark.createDataFrame(calls, "trip_id string, stop_id string, stop_sequence int, alight_at timestamp, board_at timestamp"),
        spark.createDataFrame(list(stations.items()), "stop_id string, parent_station string"), "s0", F.lit(DAY + dt.timedelta(minutes=30)))
    assert {r["stop_id"]: r["arrival_at"] for r in got.collect()} == plain_search(calls, stations, "s0", DAY + dt.timedelta(minutes=30))


def test_calls_without_boarding_or_alighting(spark):
    rows = [("t", "a", 1, "08:00:00", "08:01:00", "1", None), ("t", "b", 2, "25:00:00", "soon", None, "1"), ("t", "gone", 3, "09:00:00", "09:00:00", None, None), ("t", "a", None, "09:00:00", "09:00:00", None, None)]
    times = spark.createDataFrame(rows, "trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string, pickup_type string, drop_off_type string")
    trips = spark.sql("select 't' trip_id, '1' service_id")
    calls = running_calls(trips, times, spark.sql("select explode(array('a', 'b')) stop_id"), spark.sql("select '1' service_id"), "2024-01-15")
    assert {(r["stop_id"], str(r["alight_at"]), r["board_at"]) for r in calls.collect()} == {("a", "2024-01-15 13:00:00", None), ("b", "None", None)}
