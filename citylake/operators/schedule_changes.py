"""What a schedule delivery changed against the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The column that tells what a row of each schedule table is about.
ENTITY_IDS = {
    "routes": "route_id", "calendar": "service_id", "calendar_dates": "service_id", "stops": "stop_id", "trips": "trip_id", "stop_times": "trip_id",
}


def schedule_changes(rows: DataFrame, entity: str) -> DataFrame:
    """Entities that an extract added, removed or changed: extract_time, entity_id, change, changed_columns.

    An entity is all rows of an extract with the same ``entity`` column. Versions are equal when
    they have the same distinct rows. Rows present in both versions cancel out first, so the
    values of each column are compared only for entities that differ.
    """
    columns = [c for c in rows.columns if c != "extract_time"]
    extracts = rows.select("extract_time").distinct()
    times = Window.orderBy("extract_time")  # one row per delivery
    pairs = extracts.withColumn("_older", F.lag("extract_time").over(times)).where("_older is not null")
    roles = pairs.select("extract_time", F.col("extract_time").alias("_in"), F.lit(True).alias("_new")).union(
        pairs.select("extract_time", F.col("_older").alias("_in"), F.lit(False).alias("_new")))
    versions = rows.withColumnRenamed("extract_time", "_in").join(roles, "_in").groupBy("extract_time", *columns).agg(
        F.bool_or("_new").alias("_new"), F.bool_or(~F.col("_new")).alias("_old"))
    by_entity = ["extract_time", F.col(entity).alias("entity_id")]
    differing = versions.groupBy(*by_entity).agg(
        F.bool_or("_new").alias("_is"), F.bool_or("_old").alias("_was"), F.bool_or(F.col("_new") != F.col("_old")).alias("_differs")
    ).where("_differs")
    change = F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed").otherwise("changed")
    differing = differing.select("extract_time", "entity_id", change.alias("change"))

    changed = differing.where("change = 'changed'").select("extract_time", F.col("entity_id").alias("_id"))
    same = (F.col("v.extract_time") == F.col("c.extract_time")) & F.col(f"v.{entity}").eqNullSafe(F.col("c._id"))
    compared = versions.alias("v").join(changed.alias("c"), same, "left_semi")
    # A struct also carries a missing value, which a plain set would leave out.
    values = [F.collect_set(F.when(F.col(side), F.struct(c))).alias(f"{side}_{c}") for c in columns for side in ("_new", "_old")]
    sets = compared.groupBy(*by_entity).agg(*values)
    differs = [F.when(F.array_sort(f"_new_{c}") != F.array_sort(f"_old_{c}"), F.lit(c)) for c in sorted(columns)]
    named = sets.select("extract_time", F.col("entity_id").alias("_id"), F.array_compact(F.array(*differs)).alias("changed_columns"))
    found = (F.col("d.extract_time") == F.col("n.extract_time")) & F.col("d.entity_id").eqNullSafe(F.col("n._id"))
    return differing.alias("d").join(named.alias("n"), found, "left").select(
        "d.extract_time", "d.entity_id", "d.change", F.coalesce("n.changed_columns", F.array().cast("array<string>")).alias("changed_columns"))
