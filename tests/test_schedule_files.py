"""Deliveries written out by hand."""

import datetime as dt

import pytest

from citylake.plans.warehouse import load_schedule_files
from citylake.session import new_state_dir

FIRST, SECOND = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 8, 6)


@pytest.fixture
def deliver(spark):
    def write(files):
        folder = new_state_dir(spark, "delivery")
        for table, lines in files.items():
            spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{folder}/{table}.txt")
        return folder

    return write


def test_a_delivery_replaces_only_itself(spark, deliver):
    path = new_state_dir(spark, "schedule")
    routes = ['route_color,"route_id", route_long_name,colour', ',5," King, \"\"the\"\" street ",x']
    times = ["stop_sequence,trip_id,shape_dist_travele,stop_id", "1,t,0.5,s", " 2 ,t,far,s", ",t,,s"]
    report = load_schedule_files(spark, {FIRST: deliver({"routes": routes, "stop_times": times}), SECOND: deliver({"routes": routes})}, path)
    want = {("gtfs_routes", FIRST, 1, 0, 7), ("gtfs_routes", SECOND, 1, 0, 7), ("gtfs_stop_times", FIRST, 3, 1, 18)}
    assert {tuple(r) for r in report.collect()} == want
    names = {r["route_long_name"] for r in spark.read.parquet(f"{path}/routes").collect()}
    assert names == {' King, "the" street '}
    assert [r["stop_sequence"] for r in spark.read.parquet(f"{path}/stop_times_rejects").collect()] == [2]

    again = load_schedule_files(spark, {FIRST: deliver({"routes": [*routes, ",6,,"]})}, path)
    assert {tuple(r)[:3] for r in again.collect()} == {("gtfs_routes", FIRST, 2)}
    assert {r["extract_time"]: r["count"] for r in spark.read.parquet(f"{path}/routes").groupBy("extract_time").count().collect()} == {FIRST: 2, SECOND: 1}
