"""Punctuality over the whole period: predictions against scheduled departures and against the arrivals they foretold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.times import DEFAULT_ZONE, clock_seconds, service_day_instant
from citylake.operators.ranking import first_per_group
from citylake.operators.schedule import active_services


def _services_around(predictions: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, zone: str) -> DataFrame:
    """Services running on the days of the predictions; a service day's last departures fall on later calendar days."""
    day = F.to_date(F.from_utc_timestamp("arriving_on_epoch_time", zone))
    first, last = predictions.agg(F.date_sub(F.min(day), 2).cast("string"), F.date_add(F.max(day), 1).cast("string")).first()
    return active_services(calendar, calendar_dates, first or "1970-01-01", last or "1970-01-01")


def _delay_category(minutes: Column) -> Column:
    return F.when(minutes < -5, "early").when(minutes >= 5, "delayed").when(minutes.isNotNull(), "on-time")


def prediction_delay_history(
    predictions: DataFrame, stop_map: DataFrame, trip_map: DataFrame, trips: DataFrame, stop_times: DataFrame,
    stops: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Each keyed prediction with the scheduled call of its own trip at its stop, late positive.

    The trip map tells the schedule's trip. Of the service dates around the prediction on which that trip runs,
    and its calls at the stop, the one nearest to the predicted instant counts (ties to
    the earlier). Without a mapped trip, stop or call the schedule columns are NULL.
    """
    asked = (
        predictions.join(stop_map.select(F.col("tag").alias("stop_tag"), F.col("id").alias("stop_code")), "stop_tag", "left")
        .join(trip_map.select("trip_tag", "trip_id"), "trip_tag", "left")
        .select("message_id", "route_id", "stop_tag", "trip_tag", "trip_id", "stop_code",
                F.col("published_epoch_time").alias("published_at"), F.col("arriving_on_epoch_time").alias("predicted_at"))
    )
    calls = (
        stop_times.select("trip_id", "stop_id", clock_seconds(F.col("departure_time")).alias("_secs")).where("_secs is not null")
        .join(stops.select("stop_id", "stop_code"), "stop_id")
        .join(trips.select("trip_id", "service_id"), "trip_id")
        .select("trip_id", "stop_code", "service_id", "_secs").distinct()
    )
    day = F.to_date(F.from_utc_timestamp("predicted_at", zone))
    running = _services_around(predictions, calendar, calendar_dates, zone)
    met = (
        asked.where("trip_id is not null and stop_code is not null").select("message_id", "predicted_at", "trip_id", "stop_code")
        .join(calls, ["trip_id", "stop_code"])
        .withColumn("service_date", F.explode(F.sequence(F.date_sub(day, 2), F.date_add(day, 1))))
        .join(running, ["service_date", "service_id"])
        .select("message_id", "service_date", service_day_instant(F.col("service_date"), F.col("_secs"), zone).alias("scheduled_at"),
                "predicted_at")
    )
    gap = F.abs(F.unix_micros("predicted_at") - F.unix_micros("scheduled_at"))
    nearest = first_per_group(met, ["message_id"], [gap, F.col("scheduled_at"), F.col("service_date")]).drop("predicted_at")
    late = F.unix_seconds("predicted_at") - F.unix_seconds("scheduled_at")
    return (
        asked.join(nearest, "message_id", "left")
        .withColumn("delay_minutes", F.round(late / F.lit(60.0)).cast("bigint"))
        .withColumn("delay_category", _delay_category(F.col("delay_minutes")))
    )


def route_punctuality_daily(history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per route and local day, the shares of early, on-time and delayed among the predictions with a scheduled call."""
    def share(category: str) -> Column:
        return F.avg((F.col("delay_category") == category).cast("double"))

    return history.groupBy("route_id", F.to_date(F.from_utc_timestamp("predicted_at", zone)).alias("local_date")).agg(
        F.count(F.lit(1)).alias("predictions"), F.count("delay_category").alias("matched"),
        share("early").alias("early_share"), share("on-time").alias("on_time_share"), share("delayed").alias("delayed_share"),
    )


def prediction_accuracy(history: DataFrame) -> DataFrame:
    """Per route and lead time in steps of five minutes, how far predictions were off.

    The last prediction of an arrival stands for the arrival itself and is not judged;
    errors are positive when the vehicle came earlier than predicted.
    """
    arrival = Window.partitionBy("route_id", "stop_tag", "trip_tag", "scheduled_at").orderBy(
        F.col("published_at").desc(), F.col("predicted_at").desc(), F.col("message_id"))
    judged = history.where("scheduled_at is not null").select(
        "route_id", F.unix_micros("predicted_at").alias("_predicted"), F.unix_micros("published_at").alias("_published"),
        F.first(F.unix_micros("predicted_at")).over(arrival).alias("_actual"), F.row_number().over(arrival).alias("_n"),
    ).where("_n > 1")
    error = (F.col("_predicted") - F.col("_actual")) / F.lit(1e6)
    lead = (F.floor((F.col("_actual") - F.col("_published")) / F.lit(300e6)) * 5).cast("bigint")
    return judged.groupBy("route_id", lead.alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error_seconds"), F.avg(F.abs(error)).alias("mean_abs_error_seconds"),
    )


def service_delivered(history: DataFrame, trips: DataFrame, routes: DataFrame, services: DataFrame, trip_map: DataFrame) -> DataFrame:
    """Per service date and route, how many of the scheduled trips the live feed showed running.

    Only trips that the trip map names can show; one prediction at any stop is enough.
    """
    running = (
        trips.select("trip_id", "route_id", "service_id").join(services, "service_id")
        .join(routes.select("route_id", "route_short_name"), "route_id")
        .select("service_date", "route_short_name", "trip_id").distinct()
    )
    tracked = trip_map.select("trip_id").where("trip_id is not null").distinct().withColumn("_tracked", F.lit(True))
    seen = history.where("service_date is not null").select("trip_id", "service_date").distinct().withColumn("_seen", F.lit(True))
    found = running.join(tracked, "trip_id", "left").join(seen, ["trip_id", "service_date"], "left")
    counted = found.groupBy("service_date", "route_short_name").agg(
        F.count_distinct("trip_id").alias("scheduled_trips"), F.count("_tracked").alias("tracked_trips"),
        F.count_if(F.col("_tracked") & F.col("_seen")).alias("seen_trips"),
    )
    return counted.withColumn("delivered_share", F.try_divide("seen_trips", "tracked_trips"))
