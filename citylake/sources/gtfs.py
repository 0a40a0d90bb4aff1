"""Schedule feed (GTFS) tables: landed text -> typed curated tables.

Every landed column is text. Typing keeps text columns as given (the empty string
becomes NULL, nothing is trimmed), parses numbers and dates leniently about
surrounding white space, and records in ``bad_fields`` each typed column whose
non-empty text gave NULL. Service times stay text: they may pass 24:00:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.sources.tables import latest_extract, table_path

TEXT, INT, FLOAT, LAT, LON, DATE = "text", "int", "float", "decimal(8,6)", "decimal(9,6)", "date"

# Column order and warehouse type of each curated schedule table.
GTFS_TABLES: dict[str, list[tuple[str, str]]] = {
    "stop_times": [
        ("trip_id", TEXT), ("arrival_time", TEXT), ("departure_time", TEXT), ("stop_id", TEXT),
        ("stop_sequence", INT), ("stop_headsign", TEXT), ("pickup_type", TEXT), ("drop_off_type", TEXT),
        ("shape_dist_traveled", FLOAT),
    ],
    "trips": [
        ("route_id", TEXT), ("service_id", TEXT), ("trip_id", TEXT), ("trip_headsign", TEXT),
        ("trip_short_name", TEXT), ("direction_id", TEXT), ("block_id", TEXT), ("shape_id", TEXT),
        ("wheelchair_accessible", INT), ("bikes_allowed", INT),
    ],
    "stops": [
        ("stop_id", TEXT), ("stop_code", TEXT), ("stop_name", TEXT), ("stop_desc", TEXT),
        ("stop_lat", LAT), ("stop_lon", LON), ("zone_id", TEXT), ("stop_url", TEXT),
        ("location_type", INT), ("parent_station", TEXT), ("stop_timezone", TEXT), ("wheelchair_boarding", INT),
    ],
    "routes": [
        ("route_id", TEXT), ("agency_id", TEXT), ("route_short_name", TEXT), ("route_long_name", TEXT),
        ("route_desc", TEXT), ("route_type", TEXT), ("route_url", TEXT), ("route_color", TEXT),
        ("route_text_color", TEXT),
    ],
    "calendar": [
        ("service_id", TEXT), ("monday", TEXT), ("tuesday", TEXT), ("wednesday", TEXT), ("thursday", TEXT),
        ("friday", TEXT), ("saturday", TEXT), ("sunday", TEXT), ("start_date", DATE), ("end_date", DATE),
    ],
    "calendar_dates": [("service_id", TEXT), ("date", DATE), ("exception_type", INT)],
    "shapes": [
        ("shape_id", TEXT), ("shape_pt_lat", FLOAT), ("shape_pt_lon", FLOAT), ("shape_pt_sequence", INT),
        ("shape_dist_traveled", FLOAT),
    ],
    "agency": [
        ("agency_id", TEXT), ("agency_name", TEXT), ("agency_url", TEXT), ("agency_timezone", TEXT),
        ("agency_lang", TEXT), ("agency_phone", TEXT), ("agency_fare_url", TEXT),
    ],
}

# Tables whose curated form carries bad_fields (routes and agency are all text).
FLAGGED_TABLES = {"stop_times", "trips", "stops", "calendar", "calendar_dates", "shapes"}

# Alternative spellings accepted on read: alias -> column.
COLUMN_ALIASES = {"shape_dist_travele": "shape_dist_traveled"}

# Casting alone would also take words such as NaN and suffixes such as 1d.
_DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def landed_schema(table: str) -> T.StructType:
    """Declared schema of a landed schedule table: every column a string, and when the extract was taken."""
    return T.StructType([T.StructField(c, T.StringType()) for c, _ in GTFS_TABLES[table]] + [T.StructField("extract_time", T.TimestampType())])


def parse_sql(col: str, kind: str) -> str:
    """SQL for the typed value of landed text column ``col``; NULL when empty or unparseable."""
    raw = f"`{col}`"
    stripped = f"regexp_replace({raw}, '^\\\\s+|\\\\s+$', '')"
    if kind == TEXT:
        return f"nullif({raw}, '')"
    if kind == INT:
        return f"CASE WHEN {stripped} RLIKE '^[+-]?[0-9]+$' THEN try_cast({stripped} AS int) END"
    if kind in (FLOAT, LAT, LON):
        return f"CASE WHEN {stripped} RLIKE '{_DECIMAL_TEXT}' THEN try_cast({stripped} AS {kind}) END"
    if kind == DATE:
        return (
            f"CASE WHEN {raw} RLIKE '^[0-9]{{8}}$' THEN try_to_date({raw}, 'yyyyMMdd') "
            f"WHEN {raw} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({raw}, 'yyyy-MM-dd') END"
        )
    raise ValueError(f"unknown kind {kind}")


def type_gtfs(landed: DataFrame, table: str) -> DataFrame:
    """Curated form of one landed schedule table, one row per input row.

    Each column is one SQL expression, so the projection is built with a single
    call into the JVM.
    """
    spec = GTFS_TABLES[table]
    exprs = [f"{parse_sql(c, kind)} AS `{c}`" for c, kind in spec] + ["extract_time"]
    if table in FLAGGED_TABLES:
        flags = [
            f"CASE WHEN `{c}` IS NOT NULL AND `{c}` <> '' AND ({parse_sql(c, kind)}) IS NULL THEN '{c}' END"
            for c, kind in spec
            if kind != TEXT
        ]
        exprs.append(f"array_compact(array({', '.join(flags)})) AS bad_fields")
    return landed.selectExpr(*exprs)


def read_schedule_text(spark: SparkSession, path: str, table: str, extract_time: dt.datetime) -> DataFrame:
    """One schedule table of a delivery from its comma-delimited text with one header line, as a landed table.

    Columns go by header name, so files may order them freely; unknown ones are ignored and
    absent ones are NULL. Quoted text stays whole and padding is kept. Fields hold no line
    breaks, as the schedule format demands, so large files are read in parts.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', encoding="UTF-8",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = {COLUMN_ALIASES.get(c.strip(), c.strip()): c for c in raw.columns}
    columns = [(F.col(f"`{names[c]}`") if c in names else F.lit(None).cast("string")).alias(c) for c, _ in GTFS_TABLES[table]]
    return raw.select(*columns, F.lit(extract_time).cast("timestamp").alias("extract_time"))


def load_gtfs(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of a landed schedule table under ``root`` (table name ``gtfs_<table>``); rows without an extract time get the present."""
    landed = spark.read.schema(landed_schema(table)).parquet(table_path(root, f"gtfs_{table}"))
    return type_gtfs(landed.withColumn("extract_time", F.coalesce("extract_time", F.current_timestamp())), table)


def latest_gtfs(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of the newest extract of a landed schedule table, without bad_fields."""
    landed = spark.read.schema(landed_schema(table)).parquet(table_path(root, f"gtfs_{table}"))
    typed = type_gtfs(landed, table)
    if "bad_fields" in typed.columns:
        typed = typed.drop("bad_fields")
    return latest_extract(typed)
