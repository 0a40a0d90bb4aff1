"""Graph-level catalogue operators: edges, label propagation, validation, search, merge and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subtypes of each entity type (a type matches itself and these).
SUBTYPES = {"ckan_resource": ["ckan_datastore_resource"]}

# Required attributes per entity type, beyond site_name, qualified_name and a name.
REQUIRED = {
    "ckan_site": ["api_url", "site_url"],
    "ckan_organization": ["title", "approval_status", "state"],
    "ckan_package": ["title", "date_published", "url"],
    "ckan_license": [],
    "ckan_resource": ["format", "url", "datastore_active", "last_modified"],
    "ckan_datastore_resource": ["format", "url", "datastore_active", "last_modified", "data_dictionary"],
}

MERGE_OUTCOMES = ("CREATED", "UPDATED", "RETRIEVED")


def guid(type_name: Column, qualified_name: Column) -> Column:
    """Stable entity id derived from (type, qualified name), so a child computes its parent's id without a lookup."""
    return F.sha2(F.concat_ws(":", type_name, qualified_name), 256)


def entity_edges(sites: DataFrame, orgs: DataFrame, packages: DataFrame, resources: DataFrame, licenses: DataFrame) -> DataFrame:
    """Relationship rows of the five types; edges whose source entity is absent are left out."""
    def edge(df: DataFrame, rel: str, src_type: str, src: str, dst_type: Column, dst: str) -> DataFrame:
        return df.select(
            "site_name", F.lit(rel).alias("relationship"), F.lit(src_type).alias("src_type"),
            F.col(src).alias("src_qualified_name"), dst_type.alias("dst_type"), F.col(dst).alias("dst_qualified_name"),
        )

    site_org = edge(
        orgs.join(sites.select("site_name", F.col("qualified_name").alias("site_qn")), "site_name"),
        "ckan_site_to_organizations", "ckan_site", "site_qn", F.lit("ckan_organization"), "qualified_name",
    )
    org_keys = orgs.select("site_name", F.col("qualified_name").alias("org_qualified_name"))
    org_pkg = edge(
        packages.join(org_keys, ["site_name", "org_qualified_name"], "left_semi"),
        "ckan_organization_to_packages", "ckan_organization", "org_qualified_name", F.lit("ckan_package"), "qualified_name",
    )
    pkg_keys = packages.select("site_name", F.col("qualified_name").alias("package_qualified_name"))
    res = resources.join(pkg_keys, ["site_name", "package_qualified_name"], "left_semi")
    pkg_res = edge(
        res.where(F.col("type_name") == "ckan_resource"), "ckan_package_to_resources", "ckan_package",
        "package_qualified_name", F.col("type_name"), "qualified_name",
    )
    pkg_ds = edge(
        res.where(F.col("type_name") == "ckan_datastore_resource"), "ckan_package_to_datastore_resources", "ckan_package",
        "package_qualified_name", F.col("type_name"), "qualified_name",
    )
    pkg_lic = edge(
        licenses.join(pkg_keys, ["site_name", "package_qualified_name"], "left_semi"),
        "ckan_package_to_license", "ckan_package", "package_qualified_name", F.lit("ckan_license"), "qualified_name",
    )
    return site_org.unionByName(org_pkg).unionByName(pkg_res).unionByName(pkg_ds).unionByName(pkg_lic)


def propagate_labels(resources: DataFrame, labels: DataFrame) -> DataFrame:
    """Every resource entity carries its package's labels."""
    pl = labels.select("site_name", F.col("qualified_name").alias("package_qualified_name"), "label")
    return resources.select("site_name", "type_name", "qualified_name", "package_qualified_name").join(
        pl, ["site_name", "package_qualified_name"]
    ).select("site_name", "type_name", "qualified_name", "label").distinct()


def _missing(df: DataFrame, type_name: Column, name: Column, required: list[str]) -> DataFrame:
    checks = {"site_name": F.col("site_name"), "qualified_name": F.col("qualified_name"), "name": name}
    checks.update({a: F.col(a) for a in required})
    flags = F.array_compact(F.array(*[F.when(c.isNull(), F.lit(a)) for a, c in checks.items()]))
    return df.select(
        type_name.alias("type_name"), "site_name", "qualified_name", F.explode(flags).alias("missing_attribute")
    )


def validate_entities(sites: DataFrame, orgs: DataFrame, packages: DataFrame, licenses: DataFrame, resources: DataFrame) -> DataFrame:
    """Entities missing an attribute their type requires, one row per missing attribute."""
    res_name = F.when(
        F.col("qualified_name").isNotNull() & F.col("package_qualified_name").isNotNull(),
        F.expr("left(qualified_name, length(qualified_name) - length(package_qualified_name) - 1)"),
    )
    res_name = F.nullif(res_name, F.lit(""))
    parts = [
        _missing(sites, F.lit("ckan_site"), F.col("name"), REQUIRED["ckan_site"]),
        _missing(orgs, F.lit("ckan_organization"), F.col("entity_name"), REQUIRED["ckan_organization"]),
        _missing(packages, F.lit("ckan_package"), F.col("entity_name"), REQUIRED["ckan_package"]),
        _missing(licenses, F.lit("ckan_license"), F.col("name"), REQUIRED["ckan_license"]),
        _missing(resources.where(F.col("type_name") == "ckan_resource"), F.col("type_name"), res_name, REQUIRED["ckan_resource"]),
        _missing(resources.where(F.col("type_name") == "ckan_datastore_resource"), F.col("type_name"), res_name,
                 REQUIRED["ckan_datastore_resource"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def label_closure(hierarchy: DataFrame, label: str) -> DataFrame:
    """``label`` and every label below it in the tree, however deep."""
    return hierarchy.sparkSession.sql(
        """
        WITH RECURSIVE below(label) AS (
            SELECT :label
            UNION ALL
            SELECT h.label FROM {hierarchy} h JOIN below b ON h.parent = b.label
        )
        SELECT DISTINCT label FROM below
        """,
        args={"label": label}, hierarchy=hierarchy,
    )


def find_entities(entity_labels: DataFrame, hierarchy: DataFrame, type_name: str = "ckan_resource", label: str = "status") -> DataFrame:
    """Entities of ``type_name`` or a subtype carrying ``label`` or a label below it."""
    types = [type_name, *SUBTYPES.get(type_name, [])]
    return (
        entity_labels.where(F.col("type_name").isin(*types))
        .join(label_closure(hierarchy, label), "label", "left_semi")
        .select("site_name", "type_name", "qualified_name")
        .distinct()
    )


def merge_entities(existing: DataFrame, incoming: DataFrame, keys: list[str], update_if_exists: bool = True,
                   ignore: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Get-or-create by key: returns (outcomes, merged).

    outcomes: one row per incoming key with CREATED (no existing row), UPDATED
    (update allowed and some attribute not in ``ignore`` differs, NULL and "" equal) or RETRIEVED.
    merged: the catalogue afterwards, existing rows kept. Incoming keys must be unique; a
    missing key value equals another missing one.
    """
    attrs = [c for c in incoming.columns if c not in keys]
    e = existing.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(*[F.col(a) for a in attrs]).alias("_e"), F.lit(True).alias("_exists"))
    i = incoming.select(*keys, F.struct(*[F.col(a) for a in attrs]).alias("_i"))
    same_keys = F.lit(True)
    for k in keys:
        same_keys = same_keys & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    j = i.join(e, same_keys, "left")
    dtypes = dict(incoming.dtypes)

    def same(a: str) -> Column:
        x, y = F.col(f"_i.{a}"), F.col(f"_e.{a}")
        if dtypes[a] == "string":
            x, y = F.nullif(x, F.lit("")), F.nullif(y, F.lit(""))
        return x.eqNullSafe(y)

    all_same = F.lit(True)
    for a in set(attrs) - set(ignore):
        all_same = all_same & same(a)
    outcome = (
        F.when(F.col("_exists").isNull(), F.lit("CREATED"))
        .when(F.lit(update_if_exists) & ~all_same, F.lit("UPDATED"))
        .otherwise(F.lit("RETRIEVED"))
    )
    decided = j.withColumn("outcome", outcome).withColumn(
        "_after", F.when(F.col("outcome") == "RETRIEVED", F.col("_e")).otherwise(F.col("_i"))
    )
    outcomes = decided.select(*keys, "outcome", "_after")
    merged = decided.select(*keys, "_after.*").unionByName(
        existing.join(incoming.select(*[F.col(k).alias(f"_key_{k}") for k in keys]), same_keys, "left_anti").select(*keys, *attrs)
    )
    return outcomes, merged


def entity_attributes(entities: DataFrame, type_name: Column, attributes: list[str]) -> DataFrame:
    """(site_name, type_name, qualified_name, attributes), so that entities of all types fit one table."""
    named = F.to_json(F.struct(*attributes, F.col("qualified_name").alias("qualifiedName")))
    return entities.select("site_name", type_name.alias("type_name"), "qualified_name", F.parse_json(named).alias("attributes"))


def export_documents(entities: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One metadata-catalogue document per entity: typeName, guid, attributes, parents by relationship, classifications.

    Relationships are told by the child, which names its parent by type, guid and qualified
    name. So a document stays small however many children an entity has.
    """
    keys = ["site_name", "type_name", "qualified_name"]
    parent = F.struct(
        F.col("src_type").alias("typeName"), guid(F.col("src_type"), F.col("src_qualified_name")).alias("guid"),
        F.struct(F.col("src_qualified_name").alias("qualifiedName")).alias("uniqueAttributes"),
    )
    parents = edges.groupBy("site_name", F.col("dst_type").alias("type_name"), F.col("dst_qualified_name").alias("qualified_name")).agg(
        F.map_from_entries(F.array_sort(F.collect_set(F.struct("relationship", parent.alias("parent"))))).alias("relationshipAttributes")
    )
    classes = labels.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct(F.col("label").alias("typeName")))).alias("classifications"))
    described = entities.join(parents, keys, "left").join(classes, keys, "left")
    own = guid(F.col("type_name"), F.col("qualified_name"))
    return described.select(*keys, own.alias("guid"), F.to_json(F.struct(
        F.col("type_name").alias("typeName"), own.alias("guid"), "attributes", "relationshipAttributes",
        F.coalesce("classifications", F.array().cast("array<struct<typeName:string>>")).alias("classifications"),
    )).alias("document"))
