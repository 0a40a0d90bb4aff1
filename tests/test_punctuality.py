"""Predictions against their own trip's calls, with rows written out by hand."""

import pytest

from citylake.operators.history import prediction_accuracy, prediction_delay_history, route_punctuality_daily, service_delivered


@pytest.fixture(scope="module")
def history(spark):
    # A night trip of Monday 15 January, due at 24:10, so at 05:10 UTC on the 16th; tag y has no trip.
    rows = [("a", "x", "04:50:00", "05:12:00"), ("b", "x", "05:01:00", "05:15:00"), ("c", "x", "05:09:00", "05:16:00"), ("d", "y", "05:00:00", "05:01:00")]
    predictions = spark.createDataFrame(rows, "message_id string, trip_tag string, pub string, due string").selectExpr(
        "message_id", "'5' as route_id", "'s' as stop_tag", "trip_tag", "timestamp('2024-01-16 ' || pub) as published_epoch_time",
        "timestamp('2024-01-16 ' || due) as arriving_on_epoch_time",
    )
    days = ", ".join(f"'{int(d == 'monday')}' as {d}" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    return prediction_delay_history(
        predictions, spark.sql("select 's' as tag, '17' as id"), spark.sql("select 'x' as trip_tag, 't' as trip_id"),
        spark.sql("select 't' as trip_id, 'wk' as service_id"),
        spark.sql("select 't' as trip_id, 'a' as stop_id, '24:10:00' as departure_time"), spark.sql("select 'a' as stop_id, '17' as stop_code"),
        spark.sql(f"select 'wk' as service_id, date'2024-01-01' as start_date, date'2024-12-31' as end_date, {days}"),
        spark.sql("select 'wk' as service_id, date'2024-02-01' as date, 2 as exception_type"),
    ).cache()


def test_delay_against_the_own_trip(history):
    found = {r["message_id"]: (r["delay_minutes"], r["delay_category"], str(r["service_date"])) for r in history.collect()}
    assert found == {"a": (2, "on-time", "2024-01-15"), "b": (5, "delayed", "2024-01-15"), "c": (6, "delayed", "2024-01-15"), "d": (None, None, "None")}


def test_daily_shares(history):
    (row,) = route_punctuality_daily(history).collect()
    assert (str(row["local_date"]), row["predictions"], row["matched"], row["early_share"]) == ("2024-01-16", 4, 3, 0.0)
    assert (row["on_time_share"], row["delayed_share"]) == (pytest.approx(1 / 3), pytest.approx(2 / 3))


def test_errors_by_lead_time(history):
    # The last prediction says 05:16, which stands for the arrival.
    found = {r["lead_minutes"]: tuple(r)[2:] for r in prediction_accuracy(history).collect()}
    assert found == {25: (1, -240.0, 240.0), 15: (1, -60.0, 60.0)}


def test_delivered_trips(spark, history):
    # Trip t was seen on its Monday; u is tracked but was never seen, v is not tracked.
    trips = spark.sql("select explode(array('t', 'u', 'v')) as trip_id, 'r' as route_id, 'wk' as service_id")
    services = spark.sql("select explode(array(date'2024-01-15', date'2024-01-22')) as service_date, 'wk' as service_id")
    routes = spark.sql("select 'r' as route_id, '5' as route_short_name")
    trip_map = spark.sql("select explode(array('t', 'u', null)) as trip_id")
    got = {str(r["service_date"]): tuple(r)[2:] for r in service_delivered(history, trips, routes, services, trip_map).collect()}
    assert got == {"2024-01-15": (3, 2, 1, 0.5), "2024-01-22": (3, 2, 0, 0.0)}
    none = service_delivered(history, trips, routes, services, trip_map.limit(0)).collect()
    assert {tuple(r)[2:] for r in none} == {(3, 0, 0, None)}
