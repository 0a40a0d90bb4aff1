"""Catalogue jobs: from harvested portal replies to entity, edge and label tables."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.text import strip_ws
from citylake.operators.catalogue import graph as G
from citylake.operators.catalogue import packages as P
from citylake.operators.catalogue import resources as R
from citylake.operators.catalogue import tags as TG
from citylake.session import ensure_checkpoint_dir, new_state_dir
from citylake.sources import harvest as H
from citylake.sources import portals as PT
from citylake.sources.tables import read_table

DEFAULT_OWNER = P.DEFAULT_OWNER


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used for steps that many later steps read (parsed packages, resources): the
    JSON is parsed once, later plans stay short, and a lost executor recomputes
    nothing before the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class CatalogueLoad:
    """The whole load for all portals; each step is built once per load.

    Steps are DataFrames over the landed replies, so the portals are never
    fetched again and every step shares the same parsed package rows.
    """

    def __init__(self, harvest: DataFrame, owner: str = DEFAULT_OWNER, package_limit: int | None = None):
        self.harvest = harvest
        self.owner = owner
        self.package_limit = package_limit

    @cached_property
    def packages(self) -> DataFrame:
        return materialize(H.package_rows(self.harvest, self.package_limit))

    @cached_property
    def organizations(self) -> DataFrame:
        return H.harvest_organizations(self.harvest)

    @cached_property
    def fields(self) -> DataFrame:
        return H.datastore_fields(self.harvest)

    @cached_property
    def sites(self) -> DataFrame:
        return P.site_entities(self.harvest, self.owner)

    @cached_property
    def orgs(self) -> DataFrame:
        return P.organization_entities(self.organizations, self.sites, self.owner)

    @cached_property
    def orphans(self) -> DataFrame:
        return P.orphan_packages(self.packages, self.organizations)

    @cached_property
    def standardized(self) -> DataFrame:
        return P.standardize_packages(P.known_packages(self.packages, self.organizations), self.owner)

    @cached_property
    def package_rows(self) -> DataFrame:
        return materialize(P.package_rows(self.standardized, self.sites))

    @cached_property
    def package_entities(self) -> DataFrame:
        return P.package_entities(self.package_rows)

    @cached_property
    def licenses(self) -> DataFrame:
        return P.license_entities(self.package_rows, self.sites)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return TG.tag_vocabulary(TG.distinct_topics(self.packages), TG.frequent_keywords(self.packages))

    @cached_property
    def topics(self) -> DataFrame:
        return TG.package_topics(self.packages, self.vocabulary)

    @cached_property
    def labels(self) -> DataFrame:
        return TG.package_labels(self.package_entities, self.topics)

    @cached_property
    def labels_corrected(self) -> DataFrame:
        return TG.package_labels(self.package_entities, self.topics, corrected=True)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return TG.label_hierarchy(self.vocabulary)

    @cached_property
    def split(self) -> DataFrame:
        return materialize(R.split_resources(self.standardized))

    @cached_property
    def folded(self) -> DataFrame:
        return R.fold_cached_resources(self.split)

    @cached_property
    def resources(self) -> DataFrame:
        return materialize(R.resource_entities(R.resource_rows(self.split, self.folded, self.package_rows), self.fields))

    @cached_property
    def edges(self) -> DataFrame:
        return G.entity_edges(self.sites, self.orgs, self.package_entities, self.resources, self.licenses)

    @cached_property
    def resource_labels(self) -> DataFrame:
        return G.propagate_labels(self.resources, self.labels)

    @cached_property
    def entity_labels(self) -> DataFrame:
        pkg = self.labels.select("site_name", F.lit("ckan_package").alias("type_name"), "qualified_name", "label")
        return pkg.unionByName(self.resource_labels)

    @cached_property
    def invalid(self) -> DataFrame:
        return G.validate_entities(self.sites, self.orgs, self.package_entities, self.licenses, self.resources)

    def totals(self) -> DataFrame:
        parts = [
            self.sites.select("site_name", F.lit("ckan_site").alias("type_name")),
            self.orgs.select("site_name", F.lit("ckan_organization").alias("type_name")),
            self.package_entities.select("site_name", F.lit("ckan_package").alias("type_name")),
            self.licenses.select("site_name", F.lit("ckan_license").alias("type_name")),
            self.resources.select("site_name", "type_name"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("site_name", "type_name").agg(F.count(F.lit(1)).alias("entities"))

    def write(self, path: str) -> CatalogueLoad:
        """Write every table under ``path``; each later one is built from those already written."""
        for name, step in CATALOGUE_TABLES.items():
            getattr(self, step).write.parquet(f"{path}/{name}")
            setattr(self, step, self.harvest.sparkSession.read.parquet(f"{path}/{name}"))
        return self


# Table of a written catalogue, and the step of the load that it holds.
CATALOGUE_TABLES = {
    "ckan_site": "sites", "ckan_organization": "orgs", "ckan_package": "package_entities", "ckan_license": "licenses",
    "ckan_resource": "resources", "edges": "edges", "package_labels": "labels", "resource_labels": "resource_labels",
    "label_hierarchy": "hierarchy", "orphan_packages": "orphans", "invalid_entities": "invalid",
}


def _load(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER, package_limit: int | None = None) -> CatalogueLoad:
    return CatalogueLoad(read_table(spark, root, "ckan_harvest"), owner, package_limit)


def harvest_packages(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return H.harvest_packages(read_table(spark, root, "ckan_harvest"), limit)


def harvest_organizations(spark: SparkSession, root: str) -> DataFrame:
    return H.harvest_organizations(read_table(spark, root, "ckan_harvest"))


def datastore_fields(spark: SparkSession, root: str) -> DataFrame:
    return H.datastore_fields(read_table(spark, root, "ckan_harvest"))


def sanitize_package_text(spark: SparkSession, root: str) -> DataFrame:
    return P.sanitize_package_text(_load(spark, root).packages)


def package_dates_epoch(spark: SparkSession, root: str) -> DataFrame:
    return P.package_dates_epoch(_load(spark, root).packages)


def distinct_topics(spark: SparkSession, root: str) -> DataFrame:
    return TG.distinct_topics(_load(spark, root).packages)


def frequent_keywords(spark: SparkSession, root: str, threshold: int = TG.DEFAULT_THRESHOLD) -> DataFrame:
    return TG.frequent_keywords(_load(spark, root).packages, threshold)


def tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).vocabulary


def package_topics(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).topics


def site_entities(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    return _load(spark, root, owner).sites


def organization_entities(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    return _load(spark, root, owner).orgs


def standardize_packages(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    return _load(spark, root, owner).standardized.drop("_v")


def portal_urls(spark: SparkSession, root: str) -> DataFrame:
    load = _load(spark, root)
    return P.portal_urls(load.standardized, load.sites).select("site_name", "position", "url")


def package_entities(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    return _load(spark, root, owner).package_entities


def package_labels(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).labels


def package_labels_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).labels_corrected


def license_entities(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).licenses


def split_resources(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).split


def fold_cached_resources(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).folded


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    load = _load(spark, root)
    return R.data_dictionary(load.fields, load.resources)


def resource_entities(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).resources


def entity_edges(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).edges


def propagate_labels(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).resource_labels


def label_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).hierarchy


def validate_entities(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).invalid


def find_entities(spark: SparkSession, root: str, type_name: str = "ckan_resource", label: str = "status") -> DataFrame:
    load = _load(spark, root)
    return G.find_entities(load.entity_labels, load.hierarchy, type_name, label)


def orphan_packages(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).orphans


def catalogue_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    load = _load(spark, root)
    return TG.catalogue_topic_counts(load.labels, load.hierarchy)


def resource_format_counts(spark: SparkSession, root: str) -> DataFrame:
    split = _load(spark, root).split
    return split.groupBy("site_name", F.lower(strip_ws(F.col("format"))).alias("format_lower")).agg(
        F.count(F.lit(1)).alias("resources"), F.count(F.when(F.col("is_datastore"), F.lit(1))).alias("datastore"),
    )


def load_catalogue(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER, package_limit: int | None = None) -> DataFrame:
    """Run the whole load, write its tables to a fresh folder in the shared state root, and report totals."""
    return _load(spark, root, owner, package_limit).write(new_state_dir(spark, "catalogue")).totals()


def dataset_listing(spark: SparkSession, root: str) -> DataFrame:
    """What the public sees of each dataset: address, maintainer, licence, readable notes, file formats and topics."""
    load = _load(spark, root)
    return P.dataset_listing(load.standardized, load.sites, load.organizations, load.split, load.topics)


def overdue_datasets(spark: SparkSession, root: str, as_of: str = "2024-01-15 17:00:00") -> DataFrame:
    """Datasets that their publisher promised to update more often than happened."""
    load = _load(spark, root)
    return P.overdue_datasets(load.package_entities, load.resources, as_of)


class HarvestedCatalogue(NamedTuple):
    """A harvest with the load of its successful replies, and the requests of each kind with whether they were answered."""

    load: CatalogueLoad
    replies: DataFrame
    listing_pages: DataFrame
    organizations: DataFrame
    packages: DataFrame
    schemas: DataFrame


def harvest_catalogue(portal: PT.Portal, sites: DataFrame, path: str, attempts: int = PT.ATTEMPTS, owner: str = DEFAULT_OWNER) -> HarvestedCatalogue:
    """Harvest all ``sites`` request by request and prepare the load of what they answered.

    Organisations are asked for by the names on the listing pages, and schemas by the
    datastore resources that remain after folding. All replies land under ``path`` first.
    """
    harvest = PT.Harvest(portal, path, attempts)
    listings, pages = harvest.collect(portal.organization_pages(sites), "organization_list")
    names = H.listed_organizations(PT.succeeded(listings)).join(sites, "site_name")
    organizations, asked = harvest.collect(PT.request(names, "organization_show", key=F.col("name"), id=F.col("name")), "organization_show")
    packages, package_pages = harvest.collect(portal.package_pages(sites), "package_search")

    load = CatalogueLoad(PT.succeeded(organizations.unionByName(packages)), owner)
    wanted = load.split.where("is_datastore and resource_id is not null").join(load.folded, ["site_name", "seq"], "left_semi")
    resources = wanted.select("site_name", "resource_id").distinct().join(sites, "site_name")
    key = F.col("resource_id")
    schemas, schema_requests = harvest.collect(PT.request(resources, "datastore_search", key=key, resource_id=key, limit=F.lit(0)), "datastore_search")
    load.fields = H.datastore_fields(PT.succeeded(schemas))
    replies = listings.unionByName(organizations).unionByName(packages).unionByName(schemas)
    return HarvestedCatalogue(load, replies, pages, asked, package_pages, schema_requests)


def _recorded(spark: SparkSession, root: str) -> tuple[PT.RecordedPortal, DataFrame, int]:
    """The portals as recorded under ``root``, their addresses, and how often a request was asked at most."""
    replies = read_table(spark, root, "ckan_harvest")
    portal = PT.RecordedPortal(replies, read_table(spark, root, "ckan_organization_lists"))
    return portal, H.portals(replies), (portal.replies.agg(F.max("_attempt")).first()[0] or 0) + 1


def harvest_portals(spark: SparkSession, root: str) -> DataFrame:
    """Page through all portals, ask again where they failed, and return every reply as it landed."""
    portal, sites, attempts = _recorded(spark, root)
    return harvest_catalogue(portal, sites, new_state_dir(spark, "harvest"), attempts).replies


def harvest_and_load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Harvest all portals, load what they answered, and report per portal what was asked for, what failed and what was loaded."""
    portal, sites, attempts = _recorded(spark, root)
    path = new_state_dir(spark, "harvest")
    harvested = harvest_catalogue(portal, sites, path, attempts)
    load = harvested.load.write(f"{path}/catalogue")

    def per_site(rows: DataFrame, name: str, only: str = "true") -> DataFrame:
        return rows.groupBy("site_name").agg(F.count_if(F.expr(only)).alias(name))

    report = sites.select("site_name")
    for counted in (
        per_site(harvested.listing_pages, "pages_failed", "not answered"),
        per_site(harvested.organizations, "organizations_listed"), per_site(harvested.organizations, "organizations_failed", "not answered"),
        per_site(load.packages, "packages"),
        per_site(harvested.schemas, "schemas_requested"), per_site(harvested.schemas, "schemas_failed", "not answered"),
        load.totals().groupBy("site_name").agg(F.sum("entities").alias("entities")),
    ):
        report = report.join(counted, "site_name", "left")
    return report.na.fill(0)


def export_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One metadata-catalogue document per entity, written as JSON lines and returned with its keys."""
    load = _load(spark, root)
    package_attributes = [c for c in P.PACKAGE_ENTITY_COLUMNS if c not in ("site_name", "qualified_name", "position")]
    resource_attributes = ["ckan_id", "format", "url", "datastore_active", "last_modified", "description", "owner", "data_dictionary", "cached_resources"]
    entities = G.entity_attributes(load.sites, F.lit("ckan_site"), ["name", "api_url", "site_url", "portal_url", "owner"])
    for rows, kind, attributes in (
        (load.orgs, F.lit("ckan_organization"), ["entity_name", "title", "approval_status", "state", "description", "owner"]),
        (load.package_entities, F.lit("ckan_package"), package_attributes),
        (load.licenses, F.lit("ckan_license"), ["ckan_id", "name", "url"]),
        (load.resources, F.col("type_name"), resource_attributes),
    ):
        entities = entities.union(G.entity_attributes(rows, kind, attributes))
    documents = G.export_documents(entities, load.edges, load.entity_labels)
    path = new_state_dir(spark, "catalogue-export")
    documents.write.partitionBy("site_name").json(path)
    return spark.read.schema(documents.schema).json(path)


def merge_catalogue(spark: SparkSession, existing: DataFrame, incoming: DataFrame, keys: list[str] | None = None,
                    update_if_exists: bool = True) -> DataFrame:
    """Merge a new load into an existing entity table by (site, qualified name).

    Returns one row per incoming entity with its outcome (CREATED, UPDATED or
    RETRIEVED) and the title the catalogue holds afterwards; the merged table is
    written as a new snapshot in the shared state folder, never over ``existing``.
    """
    from citylake.sources.snapshots import publish_snapshot

    keys = keys or ["site_name", "qualified_name"]
    outcomes, merged = G.merge_entities(existing, incoming, keys, update_if_exists)
    publish_snapshot(spark, merged, "package-entities")
    return outcomes.select(*keys, "outcome", F.col("_after.title").alias("title"))


class UnknownEntities(Exception):
    """A load brings entities that the catalogue lacks, and may not create any."""


ENTITY_KEYS = ["site_name", "type_name", "qualified_name"]
FIXED_TYPES = ("ckan_site", "ckan_organization")


def catalogue_entities(load: CatalogueLoad) -> dict[str, DataFrame]:
    """The entity tables of a load by name, each with its ``type_name``."""
    tables = {name: getattr(load, CATALOGUE_TABLES[name]) for name in CATALOGUE_TABLES if name.startswith("ckan_")}
    return {name: df if "type_name" in df.columns else df.withColumn("type_name", F.lit(name)) for name, df in tables.items()}


def reload_catalogue(existing: dict[str, DataFrame], incoming: dict[str, DataFrame], path: str, update_if_exists: bool = True,
                     create_if_new: bool = True, skip_packages: bool = False) -> DataFrame:
    """Merge a new load into a catalogue, all entity types or none, and count the outcomes per site and type.

    Both are entity tables by name, as ``catalogue_entities`` gives them. The merged tables
    form a new snapshot under ``path``; ``existing`` is never written to, and entities that
    the load lacks are kept. With ``skip_packages`` only sites and organisations are loaded,
    and those are created but never updated. Without ``create_if_new`` an entity that the
    catalogue lacks fails the load before anything is written.
    """
    names = [n for n in incoming if n in FIXED_TYPES or not skip_packages]
    merges = {
        name: G.merge_entities(existing[name], incoming[name], ENTITY_KEYS, update_if_exists and name not in FIXED_TYPES, ignore=("position",))
        for name in names
    }
    outcomes = [outcome.select("site_name", "type_name", "outcome") for outcome, _ in merges.values()]
    all_outcomes = outcomes[0]
    for outcome in outcomes[1:]:
        all_outcomes = all_outcomes.unionByName(outcome)
    counts = materialize(all_outcomes.groupBy("site_name", "type_name", "outcome").agg(F.count(F.lit(1)).alias("entities")))
    if not create_if_new:
        unknown = counts.where("outcome = 'CREATED'").agg(F.sum("entities")).first()[0]
        if unknown:
            raise UnknownEntities(f"{unknown} entities are not in the catalogue")
    for name in existing:
        (merges[name][1] if name in merges else existing[name]).write.parquet(f"{path}/{name}")
    return counts
