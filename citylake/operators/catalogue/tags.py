"""Tag vocabulary, package topics, classification labels and the label tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.json import jget, jtext

# Fixed labels of the catalogue: (label, parent, description).
FIXED_LABELS = [
    ("topic", None, "Topic associated with dataset"),
    ("EXTERNAL", None, "entity contained in external data source"),
    ("status", None, "status of dataset"),
    ("RETIRED", "status", "Dataset is retired. Do not use, but if you must then let it be at your own risk."),
    ("ACTIVE", "status", "Dataset is active"),
]
# Description of a topic label, followed by a space and the tag.
TOPIC_DESCRIPTION = "Used to classify data that has do to with"

HEALTH_MARKERS = ("health", "covid")
DEFAULT_THRESHOLD = 5


def _fold_health(c: Column) -> Column:
    hit = None
    for m in HEALTH_MARKERS:
        hit = c.contains(m) if hit is None else hit | c.contains(m)
    return F.when(hit, F.lit("health")).otherwise(c)


def _topics_text(v: str) -> Column:
    return jtext(v, "topics")


def _keywords_en(v: str) -> Column:
    return jget(v, "array<string>", "keywords", "en")


def distinct_topics(packages: DataFrame) -> DataFrame:
    """Distinct lower-cased topics of the city portal, split on commas without trimming."""
    city = packages.where(F.lower(F.col("site_name")).contains("toronto"))
    return city.select(F.explode(F.split(F.lower(_topics_text("_v")), ",", -1)).alias("topic")).distinct()


def frequent_keywords(packages: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Provincial English keywords used more than ``threshold`` times (occurrences, not packages)."""
    prov = packages.where(F.lower(F.col("site_name")).contains("ontario"))
    kw = prov.select(F.explode(_keywords_en("_v")).alias("k")).select(_fold_health(F.lower("k")).alias("keyword"))
    return kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > threshold)


def tag_vocabulary(topics: DataFrame, keywords: DataFrame) -> DataFrame:
    """Allowed tags: city topics plus frequent keywords, spaces turned into underscores."""
    t = topics.select(F.col("topic").alias("tag"))
    k = keywords.select(F.col("keyword").alias("tag"))
    return t.unionByName(k).select(F.replace(F.col("tag"), F.lit(" "), F.lit("_")).alias("tag")).distinct()


def package_topics(packages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per package, the sorted distinct topics and keywords found in the vocabulary (empty when none)."""
    v = "_v"
    topics = F.split(F.replace(F.lower(_topics_text(v)), F.lit(" "), F.lit("_")), ",", -1)
    kws = F.transform(_keywords_en(v), lambda k: _fold_health(F.replace(F.lower(k), F.lit(" "), F.lit("_"))))
    cands = F.concat(F.coalesce(topics, F.array().cast("array<string>")), F.coalesce(kws, F.array().cast("array<string>")))
    keyed = packages.select("site_name", "position", F.explode(cands).alias("tag"))
    hits = keyed.join(vocabulary.select("tag"), "tag", "left_semi").groupBy("site_name", "position").agg(
        F.array_sort(F.collect_set("tag")).alias("topics")
    )
    return packages.select("site_name", "position").join(hits, ["site_name", "position"], "left").select(
        "site_name", "position", F.coalesce(F.col("topics"), F.array().cast("array<string>")).alias("topics")
    )


def package_labels(entities: DataFrame, topics: DataFrame, corrected: bool = False) -> DataFrame:
    """Status, EXTERNAL and one label per topic for each package entity.

    A package without topics gets no labels at all;
    ``corrected`` gives it status and EXTERNAL anyway.
    """
    j = entities.select("site_name", "qualified_name", "position", "is_retired").join(topics, ["site_name", "position"], "left")
    t = F.coalesce(F.col("topics"), F.array().cast("array<string>"))
    status = F.when(F.col("is_retired"), F.lit("RETIRED")).otherwise(F.lit("ACTIVE"))
    labels = F.concat(F.array(status, F.lit("EXTERNAL")), t)
    if not corrected:
        labels = F.when(F.size(t) > 0, labels).otherwise(F.array().cast("array<string>"))
    return j.select("site_name", "qualified_name", F.explode(labels).alias("label")).distinct()


def label_hierarchy(vocabulary: DataFrame) -> DataFrame:
    """(label, parent, description): the fixed labels and one child of topic per tag."""
    spark = vocabulary.sparkSession
    fixed = spark.createDataFrame(FIXED_LABELS, "label string, parent string, description string")
    tags = vocabulary.join(F.broadcast(fixed.select(F.col("label").alias("tag"))), "tag", "left_anti").select(
        F.col("tag").alias("label"), F.lit("topic").alias("parent"),
        F.concat(F.lit(TOPIC_DESCRIPTION + " "), F.col("tag")).alias("description"),
    )
    return fixed.unionByName(tags)


def catalogue_topic_counts(labels: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Package entities per topic label and portal."""
    topics = hierarchy.where(F.col("parent") == "topic").select(F.col("label"))
    return labels.join(topics, "label", "left_semi").groupBy("site_name", F.col("label").alias("topic")).agg(
        F.count_distinct("qualified_name").alias("packages")
    )
