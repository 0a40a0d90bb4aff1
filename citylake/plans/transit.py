"""Transit jobs over the schedule feed and the live prediction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.times import DEFAULT_ZONE
from citylake.operators import predictions as pr
from citylake.operators import schedule as sc
from citylake.operators.journeys import earliest_arrivals as earliest
from citylake.operators.journeys import running_calls
from citylake.sources.gtfs import latest_gtfs
from citylake.sources.tables import read_table

DEFAULT_AS_OF = "2024-01-15 17:00:00"


def _feed(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    return [latest_gtfs(spark, root, t) for t in tables]


def keyed_predictions(spark: SparkSession, root: str, keep_received_at: bool = True) -> DataFrame:
    """The keyed predictions table: one row per message_id, newest write winning."""
    conformed = pr.conform_predictions(read_table(spark, root, "arrival_predictions"))
    return pr.keyed_predictions(conformed, keep_received_at=keep_received_at)


def stop_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_stops")


def next_scheduled_arrivals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    trips, stop_times, stops, routes = _feed(spark, root, "trips", "stop_times", "stops", "routes")
    return sc.next_scheduled_arrivals(trips, stop_times, stops, routes, as_of, zone)


def next_scheduled_arrivals_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    trips, stop_times, stops, routes, cal, cal_dates = _feed(
        spark, root, "trips", "stop_times", "stops", "routes", "calendar", "calendar_dates"
    )
    return sc.next_scheduled_arrivals_corrected(trips, stop_times, stops, routes, cal, cal_dates, as_of, zone)


def next_predicted_arrivals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pr.next_predicted_arrivals(keyed_predictions(spark, root), stop_map(spark, root), as_of)


def next_predicted_arrivals_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pr.next_predicted_arrivals(keyed_predictions(spark, root), stop_map(spark, root), as_of, corrected=True)


def current_arrival_delay(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delay board at ``as_of``, as the reporting view defines it (a late vehicle reads as early)."""
    return pr.delay_rows(
        next_predicted_arrivals(spark, root, as_of), next_scheduled_arrivals(spark, root, as_of, zone), as_of, zone
    )


def current_arrival_delay_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delay board from the corrected schedule and predictions, late vehicles positive."""
    return pr.delay_rows(
        next_predicted_arrivals_corrected(spark, root, as_of),
        next_scheduled_arrivals_corrected(spark, root, as_of, zone), as_of, zone, corrected=True,
    )


def delay_category_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pr.delay_category_counts(current_arrival_delay(spark, root, as_of))


def route_stop_profile(spark: SparkSession, root: str) -> DataFrame:
    trips, stop_times, stops, routes = _feed(spark, root, "trips", "stop_times", "stops", "routes")
    return sc.route_stop_profile(trips, stop_times, stops, routes)


def route_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    trips, stop_times, stops, routes = _feed(spark, root, "trips", "stop_times", "stops", "routes")
    return sc.route_trip_profile(trips, stop_times, stops, routes)


def route_accessibility_summary(spark: SparkSession, root: str) -> DataFrame:
    return sc.route_accessibility_summary(route_stop_profile(spark, root), route_trip_profile(spark, root))


def active_services(spark: SparkSession, root: str, first: str = "2024-01-08", last: str = "2024-01-21") -> DataFrame:
    cal, cal_dates = _feed(spark, root, "calendar", "calendar_dates")
    return sc.active_services(cal, cal_dates, first, last)


def service_times(spark: SparkSession, root: str, service_date: str = "2024-01-15", zone: str = DEFAULT_ZONE) -> DataFrame:
    (stop_times,) = _feed(spark, root, "stop_times")
    return sc.service_times(stop_times, service_date, zone)


def scheduled_departures_by_day(spark: SparkSession, root: str, first: str = "2024-01-08", last: str = "2024-01-21") -> DataFrame:
    trips, stop_times, routes = _feed(spark, root, "trips", "stop_times", "routes")
    return sc.scheduled_departures_by_day(trips, stop_times, routes, active_services(spark, root, first, last))


def route_headways(spark: SparkSession, root: str, service_date: str = "2024-01-15", zone: str = DEFAULT_ZONE) -> DataFrame:
    trips, stop_times, routes = _feed(spark, root, "trips", "stop_times", "routes")
    services = active_services(spark, root, service_date, service_date)
    return sc.route_headways(trips, stop_times, routes, services, service_date, zone)


def stop_timetable(spark: SparkSession, root: str, service_date: str = "2024-01-15", zone: str = DEFAULT_ZONE) -> DataFrame:
    trips, stop_times, stops, routes = _feed(spark, root, "trips", "stop_times", "stops", "routes")
    services = active_services(spark, root, service_date, service_date)
    return sc.stop_timetable(trips, stop_times, stops, routes, services, service_date, zone)


def earliest_arrivals(spark: SparkSession, root: str, service_date: str = "2024-01-15", start_at: str = "08:00:00",
                      origin: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How early a rider can be at every stop, leaving ``origin`` (by default the busiest stop) at ``start_at`` local time."""
    trips, stop_times, stops = _feed(spark, root, "trips", "stop_times", "stops")
    services = active_services(spark, root, service_date, service_date)
    if origin is None:
        served = stop_times.distinct().join(trips.join(services, "service_id", "left_semi").select("trip_id"), "trip_id", "left_semi")
        known = served.join(stops.select("stop_id"), "stop_id", "left_semi").groupBy("stop_id").count()
        busiest = known.orderBy(F.desc("count"), "stop_id").first()
        origin = busiest["stop_id"] if busiest else ""
    leave = F.to_utc_timestamp(F.lit(f"{service_date} {start_at}").cast("timestamp_ntz"), zone)
    return earliest(running_calls(trips, stop_times, stops, services, service_date, zone), stops, origin, leave)


def conform_predictions(spark: SparkSession, root: str) -> DataFrame:
    return pr.conform_predictions(read_table(spark, root, "arrival_predictions"))


def prediction_freshness(spark: SparkSession, root: str) -> DataFrame:
    return pr.prediction_freshness(read_table(spark, root, "arrival_predictions"))


def vehicles_per_route_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return pr.vehicles_per_route_day_approx(conform_predictions(spark, root))


def prediction_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return pr.prediction_lead_time_quantiles(keyed_predictions(spark, root, keep_received_at=False))


def unmapped_prediction_stops(spark: SparkSession, root: str) -> DataFrame:
    (stops,) = _feed(spark, root, "stops")
    return pr.unmapped_prediction_stops(read_table(spark, root, "arrival_predictions"), stop_map(spark, root), stops)


def upsert_predictions(spark: SparkSession, root: str, split_at: str = "2024-01-15 00:00:00") -> DataFrame:
    """Merge the messages received from ``split_at`` on into the keyed snapshot of those before it.

    The merged table is written as a new snapshot under the shared state folder
    and read back; the snapshot being read is never overwritten.
    """
    from citylake.sources.snapshots import publish_snapshot

    conformed = conform_predictions(spark, root)
    cut = F.to_utc_timestamp(F.lit(split_at).cast("timestamp_ntz"), "UTC")
    current = pr.keyed_predictions(conformed.where(F.col("received_at") < cut), keep_received_at=True)
    updates = conformed.where(F.col("received_at") >= cut)
    order = pr.newest_message() + [F.col(c).asc_nulls_last() for c in pr.PREDICTION_COLUMNS]
    merged = pr.upsert_by_key(current, updates, ["message_id"], order)
    return publish_snapshot(spark, merged, "predictions")
