"""Warehouse jobs: curate the landed schedule tables, register databases and views, check the feed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators import feeds as FD
from citylake.operators import gtfs_quality as Q
from citylake.operators import history as H
from citylake.operators.schedule_changes import ENTITY_IDS
from citylake.operators.schedule_changes import schedule_changes as schedule_changes_of
from citylake.plans import social as SP
from citylake.plans import transit as TR
from citylake.session import new_state_dir
from citylake.sources.gtfs import latest_gtfs, load_gtfs, read_schedule_text, type_gtfs
from citylake.sources.tables import path_exists, read_table
from citylake.warehouse import REPORTS, Warehouse, warehouse_name

LANDED_SCHEDULE = ["stop_times", "trips", "stops", "routes", "calendar", "calendar_dates"]


def curate(spark: SparkSession, root: str, table: str, path: str | None = None) -> DataFrame:
    """Type one landed schedule table, write the curated Parquet table and its rejects, and read it back.

    Rejects are the rows with a non-empty ``bad_fields``, written beside the table.
    """
    path = path or new_state_dir(spark, f"curated-{table}")
    typed = load_gtfs(spark, root, table)
    typed.write.parquet(f"{path}/{table}")
    curated = spark.read.parquet(f"{path}/{table}")
    if "bad_fields" in curated.columns:
        curated.where(F.size("bad_fields") > 0).write.parquet(f"{path}/{table}_rejects")
    return curated


def load_gtfs_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "stop_times")


def load_gtfs_trips(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "trips")


def load_gtfs_stops(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "stops")


def load_gtfs_routes(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "routes")


def load_gtfs_calendar(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "calendar")


def load_gtfs_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    return curate(spark, root, "calendar_dates")


def load_schedule_files(spark: SparkSession, deliveries: dict[dt.datetime, str], path: str) -> DataFrame:
    """Load schedule deliveries from their text files into the curated tables under ``path``, and report on them.

    ``deliveries`` names the folder of each extract time, with a file ``<table>.txt`` for each table
    that it brings. A delivery is a partition of the curated tables, so loading it again replaces
    just that. Rows with fields that do not parse are also set aside in ``<table>_rejects``.
    """
    reports = []
    for table in LANDED_SCHEDULE:
        files = {time: f"{folder}/{table}.txt" for time, folder in deliveries.items()}
        landed = [read_schedule_text(spark, file, table, time) for time, file in files.items() if path_exists(spark, file)]
        if not landed:
            continue
        typed = type_gtfs(reduce(DataFrame.union, landed), table)
        _replace_partitions(typed, f"{path}/{table}")
        curated = spark.read.schema(typed.schema).parquet(f"{path}/{table}").where(F.col("extract_time").isin(list(deliveries)))
        bad = F.lit(False)
        if "bad_fields" in typed.columns:
            bad = F.size("bad_fields") > 0
            _replace_partitions(curated.where(bad), f"{path}/{table}_rejects")
        nulls = sum((F.col(c).isNull().cast("bigint") for c in typed.columns), F.lit(0))
        reports.append(curated.groupBy(F.lit(f"gtfs_{table}").alias("table_name"), "extract_time").agg(
            F.count(F.lit(1)).alias("loaded_rows"), F.count_if(bad).alias("bad_rows"), F.sum(nulls).alias("null_fields")))
    return reduce(DataFrame.union, reports)


def _replace_partitions(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by extract time; only the partitions that they belong to are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_time").parquet(path)


def _latest_distinct(spark: SparkSession, root: str, table: str) -> DataFrame:
    return latest_gtfs(spark, root, table).distinct()


def schedule_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each schedule delivery added, removed or changed, for every table."""
    parts = [
        schedule_changes_of(load_gtfs(spark, root, table).drop("bad_fields"), entity).select(F.lit(f"gtfs_{table}").alias("table_name"), "*")
        for table, entity in ENTITY_IDS.items()
    ]
    return reduce(DataFrame.union, parts)


def validate_gtfs(spark: SparkSession, root: str) -> DataFrame:
    st, stops, trips, routes = (_latest_distinct(spark, root, t) for t in ("stop_times", "stops", "trips", "routes"))
    return Q.validate_gtfs(st, stops, trips, routes)


def resolve_stop_defaults(spark: SparkSession, root: str, agency_timezone: str = Q.DEFAULT_AGENCY_TIMEZONE) -> DataFrame:
    return Q.resolve_stop_defaults(_latest_distinct(spark, root, "stops"), agency_timezone)


def resolve_route_defaults(spark: SparkSession, root: str) -> DataFrame:
    return Q.resolve_route_defaults(_latest_distinct(spark, root, "routes"))


def build_warehouse(spark: SparkSession, root: str, as_of: str = TR.DEFAULT_AS_OF) -> Warehouse:
    """Load schedules, predictions, stop map and posts into the warehouse of ``root`` and create its reports."""
    store = Warehouse(spark, warehouse_name(root), new_state_dir(spark, "warehouse"))
    for table in LANDED_SCHEDULE:
        store.put(f"raw_{table}", load_gtfs(spark, root, table))
    store.put("raw_next_vehicle_arrival", TR.keyed_predictions(spark, root, keep_received_at=False))
    store.put("raw_next_vehicle_arrival_stops", TR.stop_map(spark, root))
    store.put("raw_tweets", SP.posts(spark, root))
    store.create_reports(as_of)
    return store


def load_warehouse(spark: SparkSession, root: str, as_of: str = TR.DEFAULT_AS_OF) -> DataFrame:
    """Load the warehouse of ``root`` and count the rows of its tables and reports."""
    store = build_warehouse(spark, root, as_of)
    counts = [
        store.report(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "rows")
        for names, kind in ((store.tables(), "table"), (REPORTS, "view")) for name in names
    ]
    return reduce(DataFrame.union, counts)


def register_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Make the warehouse of ``root`` available to SQL users, loading it if this has not been done yet, and name what it has."""
    database = f"operations_{warehouse_name(root)}"
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(f"{database}.{REPORTS[-1]}"):
        build_warehouse(spark, root)
    objects = [(database, t.name, "view" if t.tableType == "VIEW" else "table") for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(objects, "database string, name string, kind string")


def prediction_delay_history(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction against the scheduled call of its own trip."""
    tables = (latest_gtfs(spark, root, t) for t in ("trips", "stop_times", "stops", "calendar", "calendar_dates"))
    return H.prediction_delay_history(
        TR.keyed_predictions(spark, root), TR.stop_map(spark, root), read_table(spark, root, "prediction_trips"), *tables,
    )


def route_punctuality_daily(spark: SparkSession, root: str) -> DataFrame:
    return H.route_punctuality_daily(prediction_delay_history(spark, root))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return H.prediction_accuracy(prediction_delay_history(spark, root))


def punctuality_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return FD.punctuality_by_weather(prediction_delay_history(spark, root), TR.stop_map(spark, root), read_table(spark, root, "weather_observations"))


def service_delivered(spark: SparkSession, root: str, first: str = "2024-01-08", last: str = "2024-01-21") -> DataFrame:
    trips, routes = (latest_gtfs(spark, root, t) for t in ("trips", "routes"))
    return H.service_delivered(prediction_delay_history(spark, root), trips, routes, TR.active_services(spark, root, first, last),
                               read_table(spark, root, "prediction_trips"))
