"""Package standardisation and package entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.json import jstr, jtext
from citylake.functions.text import blank_to, is_blank, nullif_empty, readable, sanitize, strip_ws
from citylake.functions.times import iso_text_epoch_millis, ts_literal
from citylake.operators.ranking import broadcast_if_small, first_per_group

DEFAULT_OWNER = "catalogue-loader"


def _v() -> str:
    return "_v"


def slug(site_name: Column) -> Column:
    """Portal slug: the sanitised, lower-cased site name with spaces turned into hyphens."""
    return F.replace(F.lower(sanitize(site_name)), F.lit(" "), F.lit("-"))


def site_entities(harvest: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """One site entity per harvested portal."""
    sites = harvest.groupBy("site_name").agg(
        F.min(F.struct("api_url", "site_url", "portal_url")).alias("p")
    )
    s = slug(F.col("site_name"))
    return sites.select(
        "site_name", F.concat(s, F.lit("@external")).alias("qualified_name"), s.alias("slug"),
        F.col("site_name").alias("name"), "p.api_url", "p.site_url", "p.portal_url", F.lit(owner).alias("owner"),
    )


def organization_entities(orgs: DataFrame, sites: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """One organisation entity per (site, organisation name); namesake display names stay apart."""
    j = orgs.join(broadcast_if_small(sites.select("site_name", "slug")), "site_name")
    return j.select(
        "site_name", "name",
        F.concat(F.col("name"), F.lit("."), F.col("slug")).alias("qualified_name"),
        nullif_empty(F.col("display_name")).alias("entity_name"),
        nullif_empty(F.col("display_name")).alias("title"),
        nullif_empty(F.col("approval_status")).alias("approval_status"),
        nullif_empty(F.col("state")).alias("state"),
        F.concat(F.lit("Organization belongs to "), F.col("site_name")).alias("description"),
        F.lit(owner).alias("owner"),
    )


def known_packages(packages: DataFrame, orgs: DataFrame) -> DataFrame:
    """Package rows whose organization.name names an organisation of the same portal."""
    with_org = packages.withColumn("organization_name", jtext(_v(), "organization", "name"))
    return with_org.join(
        orgs.select("site_name", F.col("name").alias("organization_name")), ["site_name", "organization_name"], "left_semi"
    )


def orphan_packages(packages: DataFrame, orgs: DataFrame) -> DataFrame:
    """Harvested packages left out because their organisation is unknown on their portal."""
    rows = packages.select(
        "site_name", "position", jtext(_v(), "name").alias("package_name"),
        jtext(_v(), "organization", "name").alias("organization_name"),
    )
    return rows.join(
        orgs.select("site_name", F.col("name").alias("organization_name")), ["site_name", "organization_name"], "left_anti"
    ).select("site_name", "position", "package_name", "organization_name")


def standardize_packages(known: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Align package fields across portals; keeps ``_v`` for later steps.

    date_published and refresh_rate fall back on NULL only; owner_division and
    owner fall back when blank.
    """
    v = _v()
    return known.select(
        "site_name", "position", "_v",
        jstr(v, "name").alias("package_name"),
        "organization_name",
        F.coalesce(jstr(v, "date_published"), jstr(v, "metadata_created")).alias("date_published"),
        F.coalesce(jstr(v, "refresh_rate"), jstr(v, "update_frequency")).alias("refresh_rate"),
        blank_to(jstr(v, "owner_division"), F.col("organization_name")).alias("owner_division"),
        blank_to(jstr(v, "owner_email"), F.lit(owner)).alias("owner"),
    )


def portal_urls(std: DataFrame, sites: DataFrame) -> DataFrame:
    """Public address of each package, chosen by a substring test on the organisation's qualified name.

    The test covers the organisation name too, so an
    organisation named after another province gets that portal's form.
    """
    j = std.join(broadcast_if_small(sites.select("site_name", "slug", "portal_url")), "site_name")
    oq = F.concat(F.col("organization_name"), F.lit("."), F.col("slug"))
    url = (
        F.when(oq.contains("toronto") | oq.contains("ontario"), F.concat(F.col("portal_url"), F.lit("dataset/"), F.col("package_name"), F.lit("/")))
        .when(oq.contains("canada"), F.concat(F.col("portal_url"), F.lit("data/en/dataset/"), F.col("package_name"), F.lit("/")))
    )
    return j.select("*", oq.alias("org_qualified_name"), url.alias("url"))


def sanitize_package_text(packages: DataFrame) -> DataFrame:
    v = _v()
    return packages.select(
        "site_name", "position", sanitize(jstr(v, "notes")).alias("notes_clean"),
        sanitize(jstr(v, "limitations")).alias("limitations_clean"),
    )


def package_dates_epoch(packages: DataFrame) -> DataFrame:
    v = _v()
    created = jstr(v, "metadata_created")
    return packages.select(
        "site_name", "position", iso_text_epoch_millis(created).alias("metadata_created_ms"),
        iso_text_epoch_millis(F.coalesce(jstr(v, "date_published"), created)).alias("date_published_ms"),
    )


PACKAGE_ENTITY_COLUMNS = [
    "site_name", "qualified_name", "position", "entity_name", "org_qualified_name", "ckan_id", "title",
    "date_published", "url", "refresh_rate", "owner_division", "owner", "notes", "limitations", "user_description",
    "description", "is_retired", "owner_email", "maintainer_email", "mantainer", "author", "author_email",
    "information_url", "license_title",
]


def package_rows(std: DataFrame, sites: DataFrame) -> DataFrame:
    """Every standardised package with its entity attributes, before namesakes collapse.

    Resources and licences refer to the package at their own position, so this
    per-position form is kept alongside the entity table.
    """
    v = _v()
    u = portal_urls(std, sites)
    pid, pname = jstr(v, "id"), jstr(v, "name")
    entity_name = F.when(pid == pname, jstr(v, "title")).otherwise(pname)
    notes_raw = jstr(v, "notes")
    excerpt = jstr(v, "excerpt")
    user_desc = F.when(is_blank(excerpt), notes_raw).otherwise(excerpt)
    ne = nullif_empty
    return u.select(
        "site_name",
        F.concat(entity_name, F.lit("."), F.col("org_qualified_name")).alias("qualified_name"),
        "position",
        ne(entity_name).alias("entity_name"),
        "org_qualified_name",
        ne(pid).alias("ckan_id"),
        ne(jstr(v, "title")).alias("title"),
        iso_text_epoch_millis(F.col("date_published")).alias("date_published"),
        ne(F.col("url")).alias("url"),
        ne(F.lower(F.col("refresh_rate"))).alias("refresh_rate"),
        ne(F.col("owner_division")).alias("owner_division"),
        ne(F.col("owner")).alias("owner"),
        ne(sanitize(notes_raw)).alias("notes"),
        ne(sanitize(jstr(v, "limitations"))).alias("limitations"),
        ne(user_desc).alias("user_description"),
        ne(sanitize(user_desc)).alias("description"),
        F.coalesce(F.lower(jstr(v, "is_retired")) == "true", F.lit(False)).alias("is_retired"),
        *[ne(jstr(v, k)).alias(k) for k in (
            "owner_email", "maintainer_email", "mantainer", "author", "author_email", "information_url", "license_title",
        )],
        ne(jstr(v, "license_id")).alias("license_id"),
        ne(jstr(v, "license_url")).alias("license_url"),
        "_v",
    )


def package_entities(rows: DataFrame) -> DataFrame:
    """One package entity per (site, qualified name); namesakes keep the greatest position."""
    return first_per_group(rows, ["site_name", "qualified_name"], [F.col("position").desc()]).select(*PACKAGE_ENTITY_COLUMNS)


def license_entities(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """One licence per (site, licence id), from the last package naming it (greatest position).

    A licence named by a third of all packages is still reduced map-side: the
    top-1 per group runs before the shuffle.
    """
    named = rows.where(F.col("license_id").isNotNull())
    last = first_per_group(named, ["site_name", "license_id"], [F.col("position").desc()])
    j = last.join(broadcast_if_small(sites.select("site_name", "slug")), "site_name")
    return j.select(
        "site_name", F.concat(F.col("license_id"), F.lit("."), F.col("slug")).alias("qualified_name"),
        F.col("license_id").alias("ckan_id"), F.col("license_title").alias("name"), F.col("license_url").alias("url"),
        F.col("qualified_name").alias("package_qualified_name"),
    )


def dataset_listing(std: DataFrame, sites: DataFrame, orgs: DataFrame, resources: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per dataset for readers of the catalogue; packages that share a title stay apart.

    The address follows the portal that holds the dataset, whatever its organisation is called.
    """
    v = _v()
    form = F.lower(strip_ws(F.col("format")))
    formats = resources.where(form != "").groupBy("site_name", "position").agg(F.array_sort(F.collect_set(form)).alias("formats"))
    named = orgs.select("site_name", F.col("name").alias("organization_name"), "display_name")
    folder = F.when(F.lower("site_name").contains("canada"), F.lit("data/en/dataset/")).otherwise(F.lit("dataset/"))
    return (
        std.join(sites.select("site_name", "portal_url"), "site_name")
        .join(named, ["site_name", "organization_name"], "left")
        .join(formats, ["site_name", "position"], "left")
        .join(topics, ["site_name", "position"], "left")
        .select(
            "site_name", "position", nullif_empty(jstr(v, "title")).alias("title"), nullif_empty(F.col("display_name")).alias("organization"),
            F.concat("portal_url", folder, "package_name", F.lit("/")).alias("url"),
            nullif_empty(blank_to(jstr(v, "maintainer"), jstr(v, "mantainer"))).alias("maintainer"),
            nullif_empty(jstr(v, "license_title")).alias("license_title"), nullif_empty(readable(jstr(v, "notes"))).alias("notes"),
            F.coalesce("formats", F.array().cast("array<string>")).alias("formats"), F.coalesce("topics", F.array().cast("array<string>")).alias("topics"),
            F.coalesce(F.lower(jstr(v, "is_retired")) == "true", F.lit(False)).alias("is_retired"),
        )
    )


# Days within which each refresh rate promises an update.
PROMISED_DAYS = {"real-time": 1, "daily": 1, "weekly": 7, "monthly": 31, "yearly": 366}


def overdue_datasets(packages: DataFrame, resources: DataFrame, as_of: str) -> DataFrame:
    """Packages in use whose newest file is older than their refresh rate promises; undated ones show no age and are left out."""
    rate = F.lower(strip_ws(F.col("refresh_rate")))
    promised = F.lit(None).cast("int")
    for name, days in PROMISED_DAYS.items():
        promised = F.when(rate == name, days).otherwise(promised)
    newest = resources.groupBy("site_name", F.col("package_qualified_name").alias("qualified_name")).agg(F.max("last_modified").alias("_newest"))
    age = F.floor((F.unix_millis(ts_literal(as_of)) - F.col("_newest")) / F.lit(86_400_000))
    return (
        packages.where("not is_retired").join(newest, ["site_name", "qualified_name"])
        .select("site_name", "qualified_name", "refresh_rate", F.timestamp_millis("_newest").alias("last_updated"), (age - promised).cast("bigint").alias("days_overdue"))
        .where("days_overdue > 0")
    )
