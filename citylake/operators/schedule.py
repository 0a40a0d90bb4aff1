"""Schedule operators: running services, service-time instants, next departures, route profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.codes import VIEW_ROUTE_TYPES, access_flag, code_name
from citylake.functions.times import (
    DEFAULT_ZONE,
    clock_hours,
    clock_seconds,
    date_literal,
    local_date,
    service_day_instant,
    ts_literal,
    wall_time_to_utc,
)
from citylake.operators.ranking import broadcast_if_small, first_per_group

DEFAULT_AS_OF = "2024-01-15 17:00:00"
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _as_date(value: str | dt.date | Column) -> Column:
    return value if isinstance(value, Column) else date_literal(value)


def _as_instant(value: str | dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def date_range(calendar: DataFrame, first: str | dt.date | Column, last: str | dt.date | Column) -> DataFrame:
    """One row per date from ``first`` to ``last``; empty when the range is reversed.

    Its size is the parameter range in days, known before the job runs.
    """
    f, l_ = _as_date(first), _as_date(last)
    days = F.when(l_ >= f, F.sequence(f, l_)).otherwise(F.array().cast("array<date>"))
    return calendar.sparkSession.range(1).select(F.explode(days).alias("service_date"))


def active_services(calendar: DataFrame, calendar_dates: DataFrame, first, last) -> DataFrame:
    """(service_date, service_id) for every service running on a date of the range.

    Weekday calendars within their date range, plus exception type 1, minus
    exception type 2 (removal wins). Other codes and NULL dates are ignored.
    """
    days = F.broadcast(date_range(calendar, first, last))
    weekday_flag = F.element_at(F.array(*[F.col(d) for d in WEEKDAYS]), F.weekday("service_date") + 1)
    by_calendar = (
        calendar.select("service_id", "start_date", "end_date", *WEEKDAYS)
        .join(days, (F.col("service_date") >= F.col("start_date")) & (F.col("service_date") <= F.col("end_date")))
        .where(weekday_flag == "1")
        .select("service_date", "service_id")
    )
    exceptions = calendar_dates.select(F.col("date").alias("service_date"), "service_id", "exception_type").join(
        days, "service_date", "left_semi"
    )
    added = exceptions.where(F.col("exception_type") == 1).select("service_date", "service_id")
    removed = exceptions.where(F.col("exception_type") == 2).select("service_date", "service_id")
    return (
        by_calendar.unionByName(added)
        .join(removed, ["service_date", "service_id"], "left_anti")
        .where(F.col("service_id").isNotNull())
        .distinct()
    )


def service_times(stop_times: DataFrame, service_date: str | dt.date | Column = "2024-01-15", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Arrival and departure instants of each stop time on one service date, times past 24:00 included."""
    day = _as_date(service_date)
    arr = clock_seconds(F.col("arrival_time"))
    dep = clock_seconds(F.col("departure_time"))
    return stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        service_day_instant(day, arr, zone).alias("arrival_at"),
        service_day_instant(day, dep, zone).alias("departure_at"),
        dep.alias("departure_seconds"),
    )


def _view_service_id(day: Column) -> Column:
    """The reporting view's fixed weekday services: 2 on Saturday, 3 on Sunday, else 1."""
    dow = F.dayofweek(day)
    return F.when(dow == 7, F.lit("2")).when(dow == 1, F.lit("3")).otherwise(F.lit("1"))


_ARRIVAL_COLUMNS = [
    "route_short_name", "route_long_name", "direction_id", "trip_headsign", "stop_code", "stop_name",
    "stop_sequence", "scheduled_at_utc_time", "longitude", "latitude", "route_type", "rownumber",
]


def _shape_arrivals(timed: DataFrame, stops: DataFrame, routes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join timed calls (already carrying their trip's columns) to stops and routes by exact text."""
    return (
        timed.join(stops.select("stop_id", "stop_code", "stop_name", "stop_lon", "stop_lat"), "stop_id")
        .join(routes.select("route_id", "route_short_name", "route_long_name", "route_type"), "route_id")
        .select(
            "route_short_name", "route_long_name", "direction_id", "trip_headsign", "stop_code", "stop_name",
            "stop_sequence", "scheduled_at_utc_time",
            F.col("stop_lon").alias("longitude"), F.col("stop_lat").alias("latitude"),
            code_name(F.col("route_type"), VIEW_ROUTE_TYPES).alias("route_type"),
            "trip_id", "stop_id", *extra,
        )
    )


def _keep_next(rows: DataFrame, extra_ties: list[Column]) -> DataFrame:
    order = [
        F.col("scheduled_at_utc_time").asc(), F.col("trip_id").asc(), F.col("stop_sequence").asc_nulls_last(),
        F.col("stop_id").asc(), *extra_ties,
        F.col("trip_headsign").asc_nulls_last(), F.col("stop_name").asc_nulls_last(),
        F.col("route_long_name").asc_nulls_last(), F.col("route_type").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(), F.col("latitude").asc_nulls_last(),
    ]
    return first_per_group(rows, ["route_short_name", "direction_id", "stop_code"], order, rank_col="rownumber")


def next_scheduled_arrivals(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame,
    as_of: str | dt.datetime | Column = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Next departure today per (route, direction, stop code), as the reporting view defines it.

    Today is the date of ``as_of`` in ``zone``; services are fixed by weekday; departure
    times are read as wall time on that date, so times from 24:00:00 are dropped.
    The time filter runs on stop_times before any join.
    """
    now = _as_instant(as_of)
    today = local_date(now, zone)
    secs = clock_seconds(F.col("departure_time"))
    calls = (
        stop_times.select("trip_id", "stop_id", "stop_sequence", "departure_time")
        .where(clock_hours(F.col("departure_time")) < 24)
        .select("trip_id", "stop_id", "stop_sequence", wall_time_to_utc(today, secs, zone).alias("scheduled_at_utc_time"))
        .where(F.col("scheduled_at_utc_time") >= now)
    )
    todays_trips = trips.where(F.col("service_id") == _view_service_id(today))
    timed = calls.join(todays_trips.select("trip_id", "route_id", "direction_id", "trip_headsign"), "trip_id")
    return _keep_next(_shape_arrivals(timed, stops, routes), []).select(*_ARRIVAL_COLUMNS)


def next_scheduled_arrivals_corrected(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame,
    calendar: DataFrame, calendar_dates: DataFrame,
    as_of: str | dt.datetime | Column = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Next departure per (route, direction, stop code) from the real service calendar.

    Yesterday's and today's service dates both count, and times past 24:00:00 are
    instants on the following day. Stop times are pre-filtered with a constant
    bound (a call can only qualify if it would on today's service date), so the
    join sees only the calls still ahead.
    """
    now = _as_instant(as_of)
    today = local_date(now, zone)
    services = active_services(calendar, calendar_dates, F.date_sub(today, 1), today)
    running = trips.join(broadcast_if_small(services), "service_id")
    secs = clock_seconds(F.col("departure_time"))
    # instant = base(service_date) + secs and base(yesterday) <= base(today), so
    # secs >= now - base(today) is necessary for any service date.
    min_secs = F.unix_seconds(now) - F.unix_seconds(service_day_instant(today, F.lit(0), zone))
    calls = (
        stop_times.select("trip_id", "stop_id", "stop_sequence", secs.alias("secs"))
        .where(F.col("secs") >= min_secs)
    )
    rows = (
        calls.join(running.select("trip_id", "route_id", "direction_id", "trip_headsign", "service_date"), "trip_id")
        .withColumn("scheduled_at_utc_time", service_day_instant(F.col("service_date"), F.col("secs"), zone))
        .where(F.col("scheduled_at_utc_time") >= now)
        .drop("secs")
    )
    shaped = _shape_arrivals(rows, stops, routes, ("service_date",))
    return _keep_next(shaped, [F.col("service_date").asc()]).select(*_ARRIVAL_COLUMNS, "service_date")


def route_stop_profile(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct stops served by each route, with wheelchair boarding and position.

    (route_id, stop_id) pairs are deduplicated first, map-side, so the wide stop
    and route columns join a small set instead of every stop time.
    """
    pairs = (
        stop_times.select("trip_id", "stop_id")
        .join(trips.select("trip_id", "route_id"), "trip_id")
        .select("route_id", "stop_id")
        .distinct()
    )
    return (
        pairs.join(stops.select("stop_id", "stop_code", "stop_name", "wheelchair_boarding", "stop_lon", "stop_lat"), "stop_id")
        .join(routes.select("route_id", "route_short_name", "route_long_name"), "route_id")
        .select(
            "route_short_name", "route_long_name", "stop_code", "stop_name",
            access_flag(F.col("wheelchair_boarding")).alias("stop_wheelchair_boarding"),
            F.col("stop_lon").alias("longitude"), F.col("stop_lat").alias("latitude"),
        )
        .distinct()
    )


def route_trip_profile(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct trips of each route with wheelchair and bicycle flags, for trips calling at a known stop."""
    calling = (
        stop_times.select("trip_id", "stop_id")
        .join(stops.select("stop_id"), "stop_id", "left_semi")
        .select("trip_id")
        .distinct()
    )
    return (
        trips.join(calling, "trip_id", "left_semi")
        .join(routes.select("route_id", "route_short_name", "route_long_name"), "route_id")
        .select(
            "route_short_name", "route_long_name", "trip_id", "trip_headsign",
            access_flag(F.col("wheelchair_accessible")).alias("trip_wheelchair_accessible"),
            access_flag(F.col("bikes_allowed")).alias("trip_bikes_allowed"),
        )
        .distinct()
    )


def route_accessibility_summary(stop_profile: DataFrame, trip_profile: DataFrame) -> DataFrame:
    """Per route: served and accessible stops; trips, accessible trips and bicycle trips."""
    s = stop_profile.groupBy("route_short_name").agg(
        F.count_distinct("stop_code").alias("stops"),
        F.count_distinct(F.when(F.col("stop_wheelchair_boarding"), F.col("stop_code"))).alias("accessible_stops"),
    )
    t = trip_profile.groupBy("route_short_name").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct(F.when(F.col("trip_wheelchair_accessible"), F.col("trip_id"))).alias("accessible_trips"),
        F.count_distinct(F.when(F.col("trip_bikes_allowed"), F.col("trip_id"))).alias("bike_trips"),
    )
    joined = s.alias("s").join(t.alias("t"), F.col("s.route_short_name").eqNullSafe(F.col("t.route_short_name")), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.route_short_name"), F.col("t.route_short_name")).alias("route_short_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stops", "accessible_stops", "trips", "accessible_trips", "bike_trips")],
    )


def scheduled_departures_by_day(
    trips: DataFrame, stop_times: DataFrame, routes: DataFrame, services: DataFrame,
) -> DataFrame:
    """Running trips and their stop departures per (service_date, route_short_name).

    Stop times are counted once per trip (exact repeats once) before meeting the
    dates, so the large table is never multiplied by the number of days.
    """
    per_trip = stop_times.distinct().groupBy("trip_id").agg(F.count(F.lit(1)).alias("calls"))
    running = (
        trips.select("trip_id", "route_id", "service_id")
        .join(services, "service_id")
        .join(routes.select("route_id", "route_short_name"), "route_id")
        .select("service_date", "route_short_name", "trip_id")
        .distinct()
    )
    return (
        running.join(per_trip, "trip_id", "left")
        .groupBy("service_date", "route_short_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("calls"), F.lit(0)).cast("bigint").alias("departures"),
        )
    )


def route_headways(
    trips: DataFrame, stop_times: DataFrame, routes: DataFrame, services: DataFrame,
    service_date: str | dt.date = "2024-01-15", zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Departures, mean and longest gap per (route, direction, stop) on one service date.

    Each group holds one stop's departures on one day, bounded by the length of
    the day; the mean of consecutive gaps is (last - first) / (n - 1).
    """
    day = _as_date(service_date)
    running = (
        trips.select("trip_id", "route_id", "direction_id", "service_id")
        .join(services.where(F.col("service_date") == day).select("service_id"), "service_id", "left_semi")
        .join(routes.select("route_id", "route_short_name"), "route_id")
        .select("trip_id", "route_short_name", "direction_id")
    )
    departures = (
        service_times(stop_times, day, zone)
        .where(F.col("departure_at").isNotNull())
        .join(running, "trip_id")
        .select("route_short_name", "direction_id", "stop_id", F.unix_micros("departure_at").alias("t"))
        .distinct()
    )
    grouped = departures.groupBy("route_short_name", "direction_id", "stop_id").agg(
        F.array_sort(F.collect_list("t")).alias("ts")
    )
    n = F.size("ts")
    gaps = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.element_at("ts", i + 1) - F.element_at("ts", i))
    return grouped.select(
        "route_short_name", "direction_id", "stop_id",
        n.cast("bigint").alias("departures"),
        F.when(n >= 2, (F.element_at("ts", -1) - F.element_at("ts", 1)) / F.lit(60_000_000.0) / (n - 1)).alias("avg_headway_minutes"),
        F.when(n >= 2, F.array_max(gaps) / F.lit(60_000_000.0)).alias("max_headway_minutes"),
    )


def stop_timetable(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame, services: DataFrame,
    service_date: str | dt.date = "2024-01-15", zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Every call of one service date as riders read it at the stop: when, under which sign, and how to board and alight.

    A call's own headsign goes before its trip's; boarding and alighting are regular (0)
    unless the feed says otherwise. Calls without pickup stay in. Repeated rows count once.
    """
    day = _as_date(service_date)
    running = trips.join(services.where(F.col("service_date") == day).select("service_id"), "service_id", "left_semi")
    return (
        stop_times.select(
            "trip_id", "stop_id", "stop_sequence", "stop_headsign",
            service_day_instant(day, clock_seconds(F.col("departure_time")), zone).alias("departure_at"),
            F.coalesce("pickup_type", F.lit("0")).alias("pickup_type"), F.coalesce("drop_off_type", F.lit("0")).alias("drop_off_type"),
        )
        .join(running.select("trip_id", "route_id", "direction_id", "trip_headsign"), "trip_id")
        .join(stops.select("stop_id", "stop_code", "stop_name"), "stop_id")
        .join(routes.select("route_id", "route_short_name"), "route_id")
        .select(
            "stop_id", "stop_code", "stop_name", "route_short_name", "direction_id", "trip_id", "stop_sequence", "departure_at",
            F.coalesce("stop_headsign", "trip_headsign").alias("headsign"), "pickup_type", "drop_off_type",
        )
        .distinct()
    )
