"""Resources: split packages into usable resources, fold cached copies, data dictionaries, resource entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.json import jarray, jstr
from citylake.functions.text import is_blank, sanitize, strip_ws
from citylake.functions.times import iso_text_epoch_millis
from citylake.operators.ranking import first_per_group
from citylake.operators.scan import exclusive_prefix
from citylake.session import ensure_checkpoint_dir

CACHED_TYPE = "array<struct<format:string,url:string,ckan_id:string>>"
DICTIONARY_TYPE = "array<struct<name:string,description:string,data_type:string>>"


def split_resources(std: DataFrame) -> DataFrame:
    """One row per usable resource, numbered per portal in the loader's order.

    Order: package position, datastore resources first, then array index. ``seq``
    is a running count per portal computed from per-package counts, so only one
    narrow row per package meets the per-portal prefix sum, never every resource.
    """
    items = std.select("site_name", "position", F.posexplode(jarray("_v", "resources")).alias("resource_index", "r"))
    r = "r"
    flag = F.lower(strip_ws(jstr(r, "datastore_active")))
    rows = items.select(
        "site_name", "position", F.col("resource_index").cast("int").alias("resource_index"),
        jstr(r, "id").alias("resource_id"), jstr(r, "name").alias("name"), jstr(r, "url").alias("url"),
        jstr(r, "format").alias("format"), F.coalesce(flag == "true", F.lit(False)).alias("is_datastore"),
        jstr(r, "datastore_resource_id").alias("datastore_resource_id"),
        jstr(r, "last_modified").alias("last_modified"), jstr(r, "created").alias("created"),
    ).where(~is_blank(F.col("name")) & ~is_blank(F.col("url")))
    within = Window.partitionBy("site_name", "position").orderBy(F.col("is_datastore").desc(), F.col("resource_index"))
    rows = rows.withColumn("_k", F.row_number().over(within))
    per_pkg = rows.groupBy("site_name", "position").agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix(per_pkg, ["site_name"], "position", {"_off": ("sum", F.col("_n"))})
    return rows.join(offsets.select("site_name", "position", "_off"), ["site_name", "position"]).select(
        "site_name", (F.col("_off") + F.col("_k")).cast("bigint").alias("seq"), "position", "resource_index",
        "resource_id", "name", "url", "format", "is_datastore", "datastore_resource_id", "last_modified", "created",
    )


def _scan_targets(status: DataFrame) -> DataFrame:
    """What each pointing row finds before it among the rows carrying the id it points at.

    Per (site, resource id), possible targets and pointing rows are merged in seq order and
    scanned in blocks, so a repeated id does not pile into one task and no pairs are formed.
    """
    targets = status.where(F.col("resource_id").isNotNull()).select(
        "site_name", F.col("resource_id").alias("_key"), (F.col("seq") * 2 + 1).alias("_o"), F.lit(None).cast("long").alias("_ptr"),
        F.col("unfolded").alias("_tu"), F.col("seq").alias("_tseq"),
    )
    pointers = status.where(F.col("ds").isNotNull()).select(
        "site_name", F.col("ds").alias("_key"), (F.col("seq") * 2).alias("_o"), F.col("seq").alias("_ptr"),
        F.lit(None).cast("boolean").alias("_tu"), F.lit(None).cast("long").alias("_tseq"),
    )
    unknown = F.col("_tseq").isNotNull() & F.col("_tu").isNull()
    scanned = exclusive_prefix(targets.unionByName(pointers), ["site_name", "_key"], "_o", {
        "unknown_before": ("sum", F.when(unknown, F.lit(1)).otherwise(F.lit(0))),
        "last_unknown": ("max", F.when(unknown, F.col("_tseq"))),
        "unfolded_before": ("max", F.when(F.col("_tu"), F.col("_tseq"))),
    })
    return scanned.where(F.col("_ptr").isNotNull()).select(
        "site_name", F.col("_ptr").alias("seq"), "unknown_before", "last_unknown", "unfolded_before"
    )


def _follow(links: DataFrame) -> DataFrame:
    """Links (site_name, seq, to, same) carried on to the ends of their chains; each round doubles how far a link reaches."""
    links = links.checkpoint()
    while True:
        far = links.select("site_name", F.col("seq").alias("to"), F.col("to").alias("_to"), F.col("same").alias("_same"))
        met = links.join(far, ["site_name", "to"], "left").select(
            "site_name", "seq", F.coalesce("_to", "to").alias("to"),
            (F.col("same") == F.coalesce("_same", F.lit(True))).alias("same"), F.col("_to").isNotNull().alias("_moved"),
        ).checkpoint()
        links = met.drop("_moved")
        if met.where("_moved").isEmpty():
            return links


def _resolve_folds(split: DataFrame) -> DataFrame:
    """(site_name, seq, target_seq): target_seq is the row a folded row folds into, NULL when unfolded.

    A row folds when an earlier unfolded row has its datastore_resource_id as
    resource_id, into the latest such row. A pointer is folded once an earlier target is
    known unfolded, and unfolded once every earlier target is known folded. Where a single
    target is open, the pointer is folded exactly when that one is not, so chains of such
    pointers are followed to their ends by pointer doubling: a chain of n copies takes
    about log2(n) rounds.
    """
    ensure_checkpoint_dir(split.sparkSession)
    ds = F.nullif(F.col("datastore_resource_id"), F.lit(""))
    # True unfolded, False folded, NULL unknown; rows pointing nowhere are unfolded.
    status = split.select(
        "site_name", "seq", "resource_id", ds.alias("ds"), F.when(ds.isNull(), F.lit(True)).alias("unfolded")
    ).checkpoint()
    while not status.where(F.col("unfolded").isNull()).isEmpty():
        found = _scan_targets(status).withColumn(
            "new", F.when(F.col("unfolded_before").isNotNull(), F.lit(False)).when(F.col("unknown_before") == 0, F.lit(True))
        ).checkpoint()
        status = status.join(found.select("site_name", "seq", "new"), ["site_name", "seq"], "left").select(
            "site_name", "seq", "resource_id", "ds", F.coalesce("unfolded", "new").alias("unfolded")
        ).checkpoint()
        links = found.where("new is null and unknown_before = 1").select("site_name", "seq", F.col("last_unknown").alias("to"), F.lit(False).alias("same"))
        if links.isEmpty():
            continue
        ends = status.select("site_name", F.col("seq").alias("to"), F.col("unfolded").alias("_end"))
        known = _follow(links).join(ends, ["site_name", "to"]).select("site_name", "seq", (F.col("same") == F.col("_end")).alias("new"))
        status = status.join(known, ["site_name", "seq"], "left").select(
            "site_name", "seq", "resource_id", "ds", F.coalesce("unfolded", "new").alias("unfolded")
        ).checkpoint()
    targets = _scan_targets(status).select("site_name", "seq", F.col("unfolded_before").alias("target_seq"))
    return status.join(targets, ["site_name", "seq"], "left").select(
        "site_name", "seq", F.when(~F.col("unfolded"), F.col("target_seq")).alias("target_seq")
    )


def fold_cached_resources(split: DataFrame) -> DataFrame:
    """Unfolded resources with the cached copies folded into them, in seq order of the copies."""
    folds = _resolve_folds(split)
    rows = split.join(folds, ["site_name", "seq"])
    copies = rows.where(F.col("target_seq").isNotNull()).groupBy("site_name", F.col("target_seq").alias("seq")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("seq").alias("k"), F.lower("format").alias("format"), F.col("url"), F.col("resource_id").alias("ckan_id")
        ))).alias("_c")
    )
    kept = rows.where(F.col("target_seq").isNull()).join(copies, ["site_name", "seq"], "left")
    cached = F.coalesce(
        F.transform("_c", lambda e: F.struct(e["format"].alias("format"), e["url"].alias("url"), e["ckan_id"].alias("ckan_id"))),
        F.array().cast(CACHED_TYPE),
    )
    return kept.select("site_name", "seq", "resource_id", cached.cast(CACHED_TYPE).alias("cached_resources"))


def resource_rows(split: DataFrame, folded: DataFrame, packages: DataFrame) -> DataFrame:
    """Unfolded resources with their package: the package entity whose (winning) position is the resource's."""
    pkg = packages.select(
        "site_name", "position", F.col("qualified_name").alias("package_qualified_name"),
        F.col("entity_name").alias("package_entity_name"), F.col("owner").alias("package_owner"),
    )
    return (
        split.join(folded.select("site_name", "seq", "cached_resources"), ["site_name", "seq"])
        .join(pkg, ["site_name", "position"])
        .withColumn("type_name", F.when(F.col("is_datastore"), F.lit("ckan_datastore_resource")).otherwise(F.lit("ckan_resource")))
        .withColumn("qualified_name", F.concat(F.col("name"), F.lit("."), F.col("package_qualified_name")))
    )


def data_dictionary(fields: DataFrame, resources: DataFrame) -> DataFrame:
    """Ordered field list of each datastore resource entity that has a schema reply, without ``_id``."""
    ds = resources.where(F.col("type_name") == "ckan_datastore_resource").select(
        "site_name", "qualified_name", F.col("ckan_id").alias("resource_id")
    )
    notes = F.col("notes")
    desc = F.when(notes.isNotNull() & (notes != ""), sanitize(notes)).otherwise(
        F.concat(F.lit("Belongs to "), F.col("qualified_name"))
    )
    j = ds.join(fields, ["site_name", "resource_id"])
    has_reply = ds.join(fields.select("site_name", "resource_id").distinct(), ["site_name", "resource_id"], "left_semi")
    listed = j.where(F.col("field_id").isNull() | (F.col("field_id") != "_id")).groupBy("site_name", "qualified_name", "resource_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("ordinal").alias("o"), F.col("field_id").alias("name"), desc.alias("description"), F.col("field_type").alias("data_type")
        ))).alias("_d")
    )
    out = has_reply.join(listed, ["site_name", "qualified_name", "resource_id"], "left")
    dd = F.coalesce(
        F.transform("_d", lambda e: F.struct(e["name"].alias("name"), e["description"].alias("description"), e["data_type"].alias("data_type"))),
        F.array().cast(DICTIONARY_TYPE),
    )
    return out.select("site_name", "qualified_name", "resource_id", dd.cast(DICTIONARY_TYPE).alias("data_dictionary"))


def resource_entities(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """One resource entity per (site, type, qualified name); namesakes keep the greatest seq.

    Every entity's format is ``datastore``, the catalogue's stored form for every resource.
    """
    one = first_per_group(rows, ["site_name", "type_name", "qualified_name"], [F.col("seq").desc()])
    base = one.select(
        "site_name", "type_name", "qualified_name", F.col("resource_id").alias("ckan_id"), F.lit("datastore").alias("format"),
        "url", F.col("is_datastore").alias("datastore_active"),
        iso_text_epoch_millis(F.coalesce(F.col("last_modified"), F.col("created"))).alias("last_modified"),
        F.concat(F.lit("Belongs to "), F.col("package_entity_name")).alias("description"),
        F.col("package_owner").alias("owner"), "package_qualified_name", "cached_resources",
    )
    dd = data_dictionary(fields, base).select(
        "site_name", "qualified_name", "data_dictionary", F.lit("ckan_datastore_resource").alias("type_name")
    )
    j = base.join(dd, ["site_name", "type_name", "qualified_name"], "left")
    is_ds = F.col("type_name") == "ckan_datastore_resource"
    return j.select(
        "site_name", "type_name", "qualified_name", "ckan_id", "format", "url", "datastore_active", "last_modified",
        "description", "owner", "package_qualified_name",
        F.when(is_ds, F.col("data_dictionary")).cast(DICTIONARY_TYPE).alias("data_dictionary"),
        F.when(is_ds & (F.size("cached_resources") > 0), F.col("cached_resources")).cast(CACHED_TYPE).alias("cached_resources"),
    )
