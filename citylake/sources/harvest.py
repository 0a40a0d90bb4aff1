"""Typed views of landed open-data catalogue (CKAN) replies.

Landed replies have one row per reply: (reply_id, site_name, api_url, site_url,
portal_url, endpoint, request_key, position, status, fetched_at, body). A
``package_search`` reply holds one package object per row with its listing
position; ``organization_show`` and ``datastore_search`` replies are keyed by
request_key (organisation name, resource id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.json import is_array, is_object, jarray, jstr, jtext
from citylake.operators.ranking import first_per_group


def package_rows(harvest: DataFrame, limit: int | None = None) -> DataFrame:
    """(site_name, position, reply_id, _v) per harvested package: successful replies whose body is a JSON object.

    Rows sharing (site_name, position) count once (smallest reply_id). With ``limit``
    only the ``limit`` smallest positions per portal remain; the per-portal top-N is
    computed map-side first, so no task sees more than N rows per portal per partition.
    """
    v = F.try_parse_json("body")
    rows = (
        harvest.where((F.col("endpoint") == "package_search") & (F.col("status") == 200))
        .select("site_name", "position", "reply_id", v.alias("_v"))
        .where(is_object("_v"))
    )
    rows = first_per_group(rows, ["site_name", "position"], [F.col("reply_id").asc()])
    if limit is not None:
        rows = _top_n(rows, limit)
    return rows


def _top_n(rows: DataFrame, limit: int) -> DataFrame:
    w = Window.partitionBy("site_name").orderBy(F.col("position").asc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit).drop("_n")


def harvest_packages(harvest: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per (site_name, position) of the package listings."""
    v = "_v"
    res = F.when(is_array(v, "resources"), F.size(jarray(v, "resources"))).otherwise(F.lit(0))
    return package_rows(harvest, limit).select(
        "site_name", "position", jtext(v, "id").alias("package_id"), jtext(v, "name").alias("package_name"),
        jtext(v, "title").alias("title"), jtext(v, "organization", "name").alias("organization_name"),
        res.cast("int").alias("resource_count"),
    )


def listed_organizations(pages: DataFrame) -> DataFrame:
    """Distinct (site_name, name) on pages of the organisation listings."""
    names = F.from_json(F.get_json_object("body", "$.result"), "array<string>")
    return pages.select("site_name", F.explode(names).alias("name")).where("name is not null").distinct()


def harvest_organizations(harvest: DataFrame) -> DataFrame:
    """One typed row per (site_name, name) of the organisation replies."""
    v = F.try_parse_json("body")
    rows = (
        harvest.where((F.col("endpoint") == "organization_show") & (F.col("status") == 200))
        .select("site_name", "request_key", "reply_id", v.alias("_v"))
        .where(is_object("_v", "result"))
    )
    rows = first_per_group(rows, ["site_name", "request_key"], [F.col("reply_id").asc()])
    r = "_v"
    typed = rows.select(
        "site_name", "reply_id",
        *[jstr(r, "result", k).alias(k) for k in ("name", "display_name", "title", "approval_status", "state")],
    ).where(F.col("name").isNotNull())
    return first_per_group(typed, ["site_name", "name"], [F.col("reply_id").asc()]).drop("reply_id")


def datastore_fields(harvest: DataFrame) -> DataFrame:
    """One row per field of each datastore schema reply; failed replies give none."""
    v = F.try_parse_json("body")
    rows = (
        harvest.where(F.col("endpoint") == "datastore_search")
        .select("site_name", "request_key", "reply_id", "status", v.alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    rows = first_per_group(rows, ["site_name", "request_key"], [F.col("reply_id").asc()])
    ok = rows.where((F.col("status") == 200) & is_array("_v", "result", "fields"))
    fields = ok.select(
        "site_name", F.col("request_key").alias("resource_id"),
        F.posexplode(jarray("_v", "result", "fields")).alias("i", "f"),
    )
    f = "f"
    return fields.select(
        "site_name", "resource_id", (F.col("i") + 1).cast("int").alias("ordinal"),
        jstr(f, "id").alias("field_id"), jstr(f, "type").alias("field_type"), jstr(f, "info", "notes").alias("notes"),
    )


def portals(replies: DataFrame) -> DataFrame:
    """One row per portal: (site_name, api_url, site_url, portal_url)."""
    return replies.groupBy("site_name").agg(F.min(F.struct("api_url", "site_url", "portal_url")).alias("p")).select("site_name", "p.*")
