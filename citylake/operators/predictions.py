"""Live arrival predictions: conforming, keyed dedupe, next arrivals and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.times import DEFAULT_ZONE, epoch_seconds, local_date, ts_literal
from citylake.operators.ranking import first_per_group

DEFAULT_AS_OF = "2024-01-15 17:00:00"

PREDICTION_COLUMNS = [
    "message_id", "route_id", "route_title", "stop_tag", "stop_title", "trip_tag", "is_departure",
    "is_affected_by_layover", "vehicle", "block", "dir_tag", "branch", "arriving_in_minutes",
    "arriving_in_seconds", "arriving_on_epoch_time", "published_epoch_time",
]

# Newest write wins for one message: greatest published time, then latest receipt, then greatest arrival.
def newest_message() -> list[Column]:
    return [F.col("published_epoch_time").desc(), F.col("received_at").desc(), F.col("arriving_on_epoch_time").desc()]


def _as_instant(value) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def conform_predictions(messages: DataFrame) -> DataFrame:
    """Warehouse types: the two epoch-millisecond columns become instants (milliseconds kept)."""
    return messages.select(
        *PREDICTION_COLUMNS[:14],
        F.timestamp_millis(F.col("arriving_on_epoch_time").cast("bigint")).alias("arriving_on_epoch_time"),
        F.timestamp_millis(F.col("published_epoch_time").cast("bigint")).alias("published_epoch_time"),
        "received_at",
    )


def _tie_tail() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in PREDICTION_COLUMNS if c not in ("published_epoch_time", "arriving_on_epoch_time")]


def keyed_predictions(conformed: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """One row per message_id, the newest write winning; replays and late copies lose."""
    kept = first_per_group(conformed, ["message_id"], newest_message() + _tie_tail())
    return kept if keep_received_at else kept.drop("received_at")


def next_predicted_arrivals(
    predictions: DataFrame, stop_map: DataFrame, as_of=DEFAULT_AS_OF, corrected: bool = False,
) -> DataFrame:
    """Soonest predicted arrival per (route, prediction stop) after ``as_of``, joined to the stop map.

    ``predictions`` is the keyed table (one row per message, with received_at).
    Branch variants drop out (route_id must equal branch). With ``corrected``,
    only the newest message of each (route, stop, trip) counts, so a superseded
    prediction never wins.
    """
    now = _as_instant(as_of)
    p = predictions
    if corrected:
        p = first_per_group(
            p, ["route_id", "stop_tag", "trip_tag"],
            [F.col("published_epoch_time").desc(), F.col("received_at").desc(), F.col("message_id").asc()],
        )
    p = p.where((F.col("arriving_on_epoch_time") >= now) & (F.col("route_id") == F.col("branch")))
    soonest = first_per_group(
        p, ["route_id", "stop_tag"],
        [F.col("arriving_on_epoch_time").asc(), F.col("published_epoch_time").desc(), F.col("message_id").asc()],
        rank_col="rownumber",
    )
    m = stop_map.select("tag", "id", "longitude", "latitude", "name")
    return (
        soonest.join(m, soonest["stop_tag"] == m["tag"])
        .where(F.col("id").isNotNull())
        .select(
            F.col("id").alias("stop_id"), F.col("route_id").alias("route_short_name"),
            F.col("route_title").alias("route_long_name"), "stop_tag", F.col("stop_title").alias("stop_name"),
            "trip_tag", F.col("vehicle").alias("vehicle_number"), "arriving_on_epoch_time", "published_epoch_time",
            "arriving_in_minutes", "arriving_in_seconds", "rownumber", "tag", "id", "longitude", "latitude", "name",
        )
    )


def prediction_freshness(messages: DataFrame) -> DataFrame:
    """Per route: messages, distinct messages, late arrivals (> 600 s) and receipt lag in seconds."""
    lag = (F.unix_micros("received_at") - F.col("published_epoch_time").cast("bigint") * 1000) / F.lit(1_000_000.0)
    return messages.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.count(F.when(lag > 600, F.lit(1))).alias("late_messages"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def vehicles_per_route_day_approx(conformed: DataFrame, zone: str = DEFAULT_ZONE, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per (route, local day); fixed-size state per group."""
    return (
        conformed.withColumn("local_date", local_date(F.col("published_epoch_time"), zone))
        .groupBy("route_id", "local_date")
        .agg(F.approx_count_distinct("vehicle", rsd).cast("double").alias("approx_vehicles"))
    )


def prediction_lead_time_quantiles(keyed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arriving_in_seconds per route (Greenwald-Khanna sketch)."""
    return keyed.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arriving_in_seconds", 0.5, accuracy).cast("int").alias("p50_seconds"),
        F.percentile_approx("arriving_in_seconds", 0.9, accuracy).cast("int").alias("p90_seconds"),
    )


def unmapped_prediction_stops(messages: DataFrame, stop_map: DataFrame, stops: DataFrame) -> DataFrame:
    """(route, stop tag) pairs whose stop cannot reach the schedule, with the reason and message count.

    Messages are counted per pair first; only the counted pairs meet the stop map
    and the stop codes.
    """
    counted = messages.groupBy("route_id", "stop_tag").agg(F.count(F.lit(1)).alias("messages"))
    m = stop_map.select(F.col("tag"), F.col("id"))
    codes = stops.select(F.col("stop_code").alias("id")).where(F.col("id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    mapped = m.join(codes, "id", "left")
    j = counted.join(mapped, counted["stop_tag"] == mapped["tag"], "left")
    reason = (
        F.when(F.col("tag").isNull(), F.lit("no_tag"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
    )
    return j.select("route_id", "stop_tag", reason.alias("reason"), "messages").where(F.col("reason").isNotNull())


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Merge ``updates`` into ``current``: one row per key, the first under ``order`` winning.

    Idempotent: merging the same updates again gives the same rows.
    """
    return first_per_group(current.unionByName(updates), keys, order)


def delay_rows(predicted: DataFrame, scheduled: DataFrame, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE, corrected: bool = False,
               shared: tuple[str, ...] = ()) -> DataFrame:
    """The delay board: each prediction joined to the next scheduled departure at its stop.

    Joined on route short name and stop code; a prediction can meet both
    directions. Whole epoch seconds, minutes rounded half away from zero. The
    reporting view's sign (scheduled - predicted) is the default; ``corrected`` flips it
    so a late vehicle has a positive delay. Both sides must agree on the ``shared`` columns,
    which are returned too.
    """
    now = _as_instant(as_of)
    s = scheduled.alias("s")
    p = predicted.alias("p")
    met = (F.col("p.route_short_name") == F.col("s.route_short_name")) & (F.col("p.stop_id") == F.col("s.stop_code"))
    for c in shared:
        met = met & (F.col(f"p.{c}") == F.col(f"s.{c}"))
    j = p.join(s, met)
    ss = epoch_seconds(F.col("s.scheduled_at_utc_time"))
    ps = epoch_seconds(F.col("p.arriving_on_epoch_time"))
    a = epoch_seconds(now)
    diff = (ps - ss) if corrected else (ss - ps)
    delay = F.round(diff / F.lit(60.0)).cast("bigint")
    arriving = F.round((ps - a) / F.lit(60.0)).cast("bigint")
    return j.select(
        *[F.col(f"p.{c}").alias(c) for c in shared],
        F.col("p.route_short_name").alias("route_short_name"), F.col("p.stop_tag").alias("stop_tag"),
        F.col("s.stop_code").alias("stop_code"), F.col("s.direction_id").alias("direction_id"),
        F.col("p.stop_name").alias("stop_name"), F.col("s.trip_headsign").alias("trip_headsign"),
        F.from_utc_timestamp(F.col("s.scheduled_at_utc_time"), zone).alias("scheduled_at_local_time"),
        F.from_utc_timestamp(F.col("p.arriving_on_epoch_time"), zone).alias("predicted_at_local_time"),
        F.col("s.stop_sequence").alias("stop_sequence"),
        delay.alias("delay_minutes"), arriving.alias("arriving_in_minutes"),
        F.col("s.latitude").alias("latitude"), F.col("s.longitude").alias("longitude"),
        F.from_utc_timestamp(F.col("p.published_epoch_time"), zone).alias("published_local_time"),
    ).withColumn(
        "delay_category",
        F.when(F.col("delay_minutes") < -5, F.lit("early")).when(F.col("delay_minutes") >= 5, F.lit("delayed")).otherwise(F.lit("on-time")),
    )


def delay_category_counts(board: DataFrame) -> DataFrame:
    return board.groupBy("route_short_name", "delay_category").agg(
        F.count(F.lit(1)).alias("board_rows"), F.avg("delay_minutes").alias("avg_delay_minutes")
    )
