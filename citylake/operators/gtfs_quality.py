"""Schedule feed quality: rule violations and documented defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.codes import (
    ACCESS_CODES,
    DIRECTION_CODES,
    LOCATION_TYPE_CODES,
    PICKUP_DROP_OFF_CODES,
    ROUTE_TYPE_CODES,
    VEHICLE_KINDS,
    code_name,
)
from citylake.operators.ranking import first_per_group

DEFAULT_AGENCY_TIMEZONE = "America/Toronto"

VIOLATION_COLUMNS = ["table_name", "entity_id", "stop_sequence", "rule"]


def _violation(df: DataFrame, table: str, entity: str, rule: str, with_sequence: bool = False) -> DataFrame:
    seq = F.col("stop_sequence") if with_sequence else F.lit(None).cast("int")
    return df.select(F.lit(table).alias("table_name"), F.col(entity).alias("entity_id"), seq.alias("stop_sequence"), F.lit(rule).alias("rule"))


def _bad_code(col: str, codes: list) -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*codes)


def validate_gtfs(stop_times: DataFrame, stops: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Rule violations of one schedule extract (inputs already restricted and deduplicated).

    Sequence rules compare each stop time with the same trip's row at the next
    lower stop_sequence: a window per trip, bounded by the trip's length.
    """
    st = stop_times
    dup = (
        st.groupBy("trip_id", "stop_sequence").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & F.col("stop_sequence").isNotNull())
    )
    # Distance of the row with the next lower sequence: previous distinct sequence within the trip.
    per_seq = st.where(F.col("stop_sequence").isNotNull()).groupBy("trip_id", "stop_sequence").agg(
        F.collect_set("shape_dist_traveled").alias("dists")
    )
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    prev = per_seq.withColumn("prev_dists", F.lag("dists").over(w))
    shrink = prev.select(
        "trip_id", "stop_sequence",
        F.explode("dists").alias("d"), "prev_dists",
    ).where(F.exists("prev_dists", lambda p: F.col("d") <= p))
    parts = [
        _violation(dup, "stop_times", "trip_id", "duplicate_sequence", True),
        _violation(shrink, "stop_times", "trip_id", "distance_not_increasing", True),
        _violation(st.where(_bad_code("pickup_type", PICKUP_DROP_OFF_CODES) | _bad_code("drop_off_type", PICKUP_DROP_OFF_CODES)),
                   "stop_times", "trip_id", "bad_code", True),
        _violation(routes.where(_bad_code("route_type", ROUTE_TYPE_CODES)), "routes", "route_id", "bad_code"),
        _violation(stops.where(_bad_code("location_type", LOCATION_TYPE_CODES) | _bad_code("wheelchair_boarding", ACCESS_CODES)),
                   "stops", "stop_id", "bad_code"),
        _violation(trips.where(_bad_code("wheelchair_accessible", ACCESS_CODES) | _bad_code("bikes_allowed", ACCESS_CODES)
                               | _bad_code("direction_id", DIRECTION_CODES)), "trips", "trip_id", "bad_code"),
        _violation(stops.where((F.col("location_type").isNull() | F.col("location_type").isin(0, 1, 2))
                               & (F.col("stop_lat").isNull() | F.col("stop_lon").isNull())), "stops", "stop_id", "missing_coordinates"),
        _violation(stops.where(F.col("location_type").isin(2, 3, 4) & F.col("parent_station").isNull()), "stops", "stop_id", "parent_required"),
        _violation(stops.where((F.col("location_type") == 1) & F.col("parent_station").isNotNull()), "stops", "stop_id", "parent_forbidden"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def resolve_stop_defaults(stops: DataFrame, agency_timezone: str = DEFAULT_AGENCY_TIMEZONE) -> DataFrame:
    """Fill location type, wheelchair boarding and time zone from the parent station and feed defaults."""
    parents = first_per_group(
        stops.select("stop_id", "stop_name", "wheelchair_boarding", "stop_timezone"), ["stop_id"],
        [F.col("stop_name").asc_nulls_last(), F.col("wheelchair_boarding").asc_nulls_last(), F.col("stop_timezone").asc_nulls_last()],
    ).select(
        F.col("stop_id").alias("_pid"), F.col("wheelchair_boarding").alias("_pwb"), F.col("stop_timezone").alias("_ptz"),
    )
    j = stops.join(parents, stops["parent_station"] == parents["_pid"], "left")
    own_ok = F.col("wheelchair_boarding").isin(1, 2)
    parent_ok = F.col("_pid").isNotNull() & F.col("_pwb").isin(1, 2)
    wb = F.when(own_ok, F.col("wheelchair_boarding")).when(parent_ok, F.col("_pwb")).otherwise(F.coalesce(F.col("wheelchair_boarding"), F.lit(0)))
    return j.select(
        "stop_id",
        F.coalesce(F.col("location_type"), F.lit(0)).alias("location_type"),
        "parent_station",
        wb.cast("int").alias("wheelchair_boarding"),
        F.coalesce(F.col("stop_timezone"), F.when(F.col("_pid").isNotNull(), F.col("_ptz")), F.lit(agency_timezone)).alias("stop_timezone"),
    )


def resolve_route_defaults(routes: DataFrame) -> DataFrame:
    """Default colours (FFFFFF on 000000) and the vehicle kind of each route type."""
    return routes.select(
        "route_id", "route_short_name",
        F.coalesce(F.col("route_color"), F.lit("FFFFFF")).alias("route_color"),
        F.coalesce(F.col("route_text_color"), F.lit("000000")).alias("route_text_color"),
        code_name(F.col("route_type"), VEHICLE_KINDS).alias("vehicle"),
    )
