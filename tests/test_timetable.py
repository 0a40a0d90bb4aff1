"""The stop timetable against rows written out by hand."""

from citylake.operators.schedule import stop_timetable


def test_signs_defaults_and_times_past_midnight(spark):
    trips = spark.createDataFrame(
        [("r", "wk", "t1", "0", "Downtown"), ("r", "wk", "t1", "0", "Downtown"), ("r", "sat", "t2", "0", "Downtown")],
        "route_id string, service_id string, trip_id string, direction_id string, trip_headsign string",
    )
    calls = spark.createDataFrame(
        [("t1", "24:10:00", "a", 1, None, None, "1"), ("t1", "soon", "a", 2, "Depot", "1", None), ("t2", "08:00:00", "a", 1, None, None, None)],
        "trip_id string, departure_time string, stop_id string, stop_sequence int, stop_headsign string, pickup_type string, drop_off_type string",
    )
    stops = spark.createDataFrame([("a", "17", "Main St")], "stop_id string, stop_code string, stop_name string")
    routes = spark.createDataFrame([("r", "5")], "route_id string, route_short_name string")
    services = spark.sql("select date'2024-01-15' as service_date, 'wk' as service_id")
    found = stop_timetable(trips, calls, stops, routes, services, "2024-01-15", "US/Eastern")
    rows = found.selectExpr("stop_sequence", "string(departure_at)", "headsign", "pickup_type", "drop_off_type").orderBy("stop_sequence")
    assert [tuple(r) for r in rows.collect()] == [(1, "2024-01-16 05:10:00", "Downtown", "0", "1"), (2, None, "Depot", "1", "0")]
