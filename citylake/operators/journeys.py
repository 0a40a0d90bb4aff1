"""Earliest arrivals by scheduled service: how far a rider gets from one stop, with any number of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.times import DEFAULT_ZONE, clock_seconds, date_literal, service_day_instant
from citylake.session import ensure_checkpoint_dir


def running_calls(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, services: DataFrame, service_date: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Calls of the trips running on a date, at known stops: trip, stop, sequence, and when riders may alight and board there."""
    day = date_literal(service_date)

    def instant(column: str, barred: str) -> Column:
        at = service_day_instant(day, clock_seconds(F.col(column)), zone)
        return F.when(F.coalesce(F.col(barred) != "1", F.lit(True)), at)

    running = trips.join(services, "service_id", "left_semi").select("trip_id").distinct()
    calls = stop_times.join(running, "trip_id", "left_semi").join(stops.select("stop_id"), "stop_id", "left_semi").where("stop_sequence is not null")
    return calls.select("trip_id", "stop_id", "stop_sequence", instant("arrival_time", "drop_off_type").alias("alight_at"),
                        instant("departure_time", "pickup_type").alias("board_at")).distinct()


def earliest_arrivals(calls: DataFrame, stops: DataFrame, origin: str, start_at: Column) -> DataFrame:
    """(stop_id, arrival_at) of every stop that a rider at ``origin`` can reach from ``start_at`` on, the origin included.

    Each round lets riders take one more vehicle: on every trip, the earliest departure that
    they can catch before a call decides whether they can alight there. Rounds go on until
    no stop is reached earlier, so there are as many as the longest useful journey has
    vehicles. A rider at a stop is also at all stops of the same station.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    calls = calls.checkpoint()
    place = F.coalesce(F.concat(F.lit("station "), "parent_station"), F.concat(F.lit("stop "), "stop_id"))
    stations = stops.select("stop_id", place.alias("place")).distinct().checkpoint()

    def spread(reached: DataFrame) -> DataFrame:
        """Earliest arrival at each stop, shared within its station."""
        at_place = reached.join(stations, "stop_id").groupBy("place").agg(F.min("arrival_at").alias("arrival_at"))
        return stations.join(at_place, "place").groupBy("stop_id").agg(F.min("arrival_at").alias("arrival_at"))

    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    reached = spread(stops.where(F.col("stop_id") == origin).select("stop_id", start_at.alias("arrival_at"))).checkpoint()
    while True:
        caught = F.when(F.col("board_at") >= F.col("arrival_at"), F.col("board_at"))
        riding = calls.join(reached, "stop_id", "left").withColumn("_boarded", F.min(caught).over(before))
        alighted = riding.where("_boarded <= alight_at").groupBy("stop_id").agg(F.min("alight_at").alias("arrival_at"))
        after = spread(reached.union(alighted)).checkpoint()
        if after.exceptAll(reached).isEmpty():
            return reached
        reached = after
