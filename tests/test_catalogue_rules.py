"""Catalogue rules checked on hand-built rows."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from citylake.operators.catalogue import resources as R
from citylake.operators.catalogue import tags as TG
from citylake.operators.catalogue.graph import label_closure, merge_entities
from citylake.plans import catalogue
from citylake.session import new_state_dir


def _split(spark, rows):
    data = [("site", seq, seq, 0, rid, f"n{seq}", f"u{seq}", fmt, True, ds, None, None) for seq, rid, ds, fmt, _ in rows]
    schema = ("site_name string, seq bigint, position bigint, resource_index int, resource_id string, name string, url string, "
              "format string, is_datastore boolean, datastore_resource_id string, last_modified string, created string")
    return spark.createDataFrame(data, schema)


def test_copies_fold_into_the_latest_earlier_resource_that_stands(spark):
    rows = [
        (1, "a", None, "CSV", "u1"), (2, "a", None, "CSV", "u2"), (3, "x", "a", "json", "u3"),  # into the second "a"
        (4, "y", "later", None, "u4"), (5, "later", "", "CSV", "u5"), (6, "z", "later", None, "u6"),  # only 6 points backwards
    ]
    got = {r["seq"]: [e["ckan_id"] for e in r["cached_resources"]] for r in R.fold_cached_resources(_split(spark, rows)).collect()}
    assert got == {1: [], 2: ["x"], 4: [], 5: ["z"]}


def test_fold_chain(spark):
    # c copies b, which copies a: b folds into a, so c points at a folded row and stays.
    rows = [(1, "a", None, "CSV", "u1"), (2, "b", "a", "CSV", "u2"), (3, "c", "b", "CSV", "u3"), (4, "d", "zz", "CSV", "u4")]
    got = {r["seq"]: len(r["cached_resources"]) for r in R.fold_cached_resources(_split(spark, rows)).collect()}
    assert got == {1: 1, 3: 0, 4: 0}


def _packages(spark, site, bodies):
    rows = [(site, i, json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "site_name string, position bigint, body string").select(
        "site_name", "position", F.try_parse_json("body").alias("_v")
    )


def test_keyword_threshold_and_health_fold(spark):
    bodies = [{"keywords": {"en": ["Bus"] * 3 + ["Public Health", "COVID-19"]}}, {"keywords": {"en": ["bus", "bus", "BUS"]}},
              {"keywords": {"en": ["ferry"] * 5, "fr": ["x"] * 9}}]
    got = {r["keyword"]: r["occurrences"] for r in TG.frequent_keywords(_packages(spark, "Ontario Data", bodies)).collect()}
    assert got == {"bus": 6}


def test_topics_split_without_trim_and_vocabulary(spark):
    pk = _packages(spark, "Toronto Portal", [{"topics": "A, b"}, {"topics": None}, {"topics": "Public Health"}])
    topics = {r["topic"] for r in TG.distinct_topics(pk).collect()}
    assert topics == {"a", " b", "public health"}
    vocab = TG.tag_vocabulary(TG.distinct_topics(pk), spark.createDataFrame([], "keyword string"))
    assert {r["tag"] for r in vocab.collect()} == {"a", "_b", "public_health"}
    per = {r["position"]: r["topics"] for r in TG.package_topics(pk, vocab).collect()}
    assert per == {0: ["_b", "a"], 1: [], 2: ["public_health"]}


def test_missing_keys_match_when_merging(spark):
    rows = spark.createDataFrame([("t", None, "x"), ("t", "q", "y")], "type_name string, qualified_name string, name string")
    outcomes, merged = merge_entities(rows, rows, ["type_name", "qualified_name"])
    assert {r["outcome"] for r in outcomes.collect()} == {"RETRIEVED"} and merged.count() == 2


def test_a_long_chain_of_copies_folds_in_few_rounds(spark, monkeypatch):
    """Each copy points at the one before: every second one folds, whatever the length of the chain."""
    rounds = []
    follow = R._follow
    monkeypatch.setattr(R, "_follow", lambda links: rounds.append(1) or follow(links))
    rows = [(i, f"r{i}", f"r{i - 1}" if i else None, "CSV", "u") for i in range(1000)]
    got = {r["seq"]: len(r["cached_resources"]) for r in R.fold_cached_resources(_split(spark, rows)).collect()}
    assert got == {i: 1 for i in range(0, 1000, 2)}
    assert len(rounds) == 1


def test_labels_are_found_at_any_depth(spark):
    tree = [("status", None), ("ACTIVE", "status"), ("new", "ACTIVE"), ("this week", "new"), ("today", "this week"), ("topic", None)]
    hierarchy = spark.createDataFrame(tree, "label string, parent string")
    assert {r["label"] for r in label_closure(hierarchy, "status").collect()} == {"status", "ACTIVE", "new", "this week", "today"}
    assert [r["label"] for r in label_closure(hierarchy, "unknown").collect()] == ["unknown"]


def _catalogue(spark, titles):
    schema = "site_name string, type_name string, qualified_name string, position long, title string"
    rows = {t: [("s", t, name, i, title) for i, (name, title) in enumerate(titles.items())] for t in ("ckan_organization", "ckan_package")}
    return {t: spark.createDataFrame(r, schema) for t, r in rows.items()}


def test_reload_merges_all_types_or_none(spark):
    old, new = _catalogue(spark, {"a": "A", "b": None, "kept": "K"}), _catalogue(spark, {"b": "", "a": "changed", "c": "C"})

    def reload(**options):
        path = new_state_dir(spark, "catalogue")
        counts = catalogue.reload_catalogue(old, new, path, **options)
        return {(r["type_name"], r["outcome"]): r["entities"] for r in counts.collect()}, path

    counts, path = reload()
    assert counts == {("ckan_organization", "CREATED"): 1, ("ckan_organization", "RETRIEVED"): 2,
                      ("ckan_package", "CREATED"): 1, ("ckan_package", "RETRIEVED"): 1, ("ckan_package", "UPDATED"): 1}
    titles = {r["qualified_name"]: r["title"] for r in spark.read.parquet(f"{path}/ckan_package").collect()}
    assert titles == {"a": "changed", "b": None, "c": "C", "kept": "K"}
    assert set(reload(skip_packages=True)[0]) == {("ckan_organization", "CREATED"), ("ckan_organization", "RETRIEVED")}
    assert ("ckan_package", "UPDATED") not in reload(update_if_exists=False)[0]
    path = new_state_dir(spark, "catalogue")
    with pytest.raises(catalogue.UnknownEntities):
        catalogue.reload_catalogue(old, new, path, create_if_new=False)
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
