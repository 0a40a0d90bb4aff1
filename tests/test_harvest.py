"""Harvesting with made-up portals that fail now and then: nothing is lost without being reported."""

import json

import pytest
from pyspark.sql import functions as F

from citylake.plans import catalogue
from citylake.session import new_state_dir
from citylake.sources import harvest as H
from citylake.sources import portals as P

SITES = [("Toronto Test", "http://one.invalid/api/", "http://one.invalid/", "http://one.invalid/"),
         ("Canada Test", "http://two.invalid/api/", "http://two.invalid/", "http://two.invalid/")]
SITE_SCHEMA = "site_name string, api_url string, site_url string, portal_url string"


def portal(packages=25, broken=lambda url, action, params: False):
    def fetch(url, action, params):
        if broken(url, action, params):
            return 503, '{"success": false}'
        if action == "package_search":
            start, rows = int(params.get("start", 0)), int(params["rows"])
            found = [{"id": f"p{i}", "name": f"pkg-{i}", "title": f"Package {i}", "organization": {"name": f"org-{i % 2}"}, "resources": [
                {"id": f"r{i}", "name": "table", "url": "http://x.invalid", "format": "CSV", "datastore_active": True}]} for i in range(start, min(start + rows, packages))]
            return 200, json.dumps({"result": {"count": packages, "results": found}})
        if action == "organization_list":
            return 200, json.dumps({"result": ["org-0", "org-1"]})
        if action == "organization_show":
            return 200, json.dumps({"result": {"name": params["id"], "display_name": params["id"].upper()}})
        return 200, json.dumps({"result": {"fields": [{"id": "a", "type": "text"}]}})

    return P.HttpPortal(fetch, parallelism=2, page_size=10, wait=0)


def harvested(spark, portal, attempts=2):
    return catalogue.harvest_catalogue(portal, spark.createDataFrame(SITES, SITE_SCHEMA), new_state_dir(spark, "harvest"), attempts)


def test_everything_arrives_once(spark):
    got = harvested(spark, portal())
    assert all(ledger.where("not answered").isEmpty() for ledger in got[2:])
    assert got.packages.count() == 6 and got.schemas.count() == 50
    packages = H.harvest_packages(P.succeeded(got.replies))
    assert packages.count() == packages.select("site_name", "package_id").distinct().count() == 50
    totals = {(r["site_name"], r["type_name"]): r["entities"] for r in got.load.totals().collect()}
    assert totals["Canada Test", "ckan_package"] == 25 and totals["Canada Test", "ckan_datastore_resource"] == 25


def test_a_failed_page_is_reported_and_hides_nothing_else(spark):
    got = harvested(spark, portal(broken=lambda url, action, p: "two" in url and action == "package_search" and p.get("start") == 10))
    failed = got.packages.where("not answered").collect()
    assert [(r["site_name"], r["position"]) for r in failed] == [("Canada Test", 10)]
    counts = {r["site_name"]: r["count"] for r in got.load.packages.groupBy("site_name").count().collect()}
    assert counts == {"Toronto Test": 25, "Canada Test": 15}


def test_a_failed_listing_is_reported(spark):
    got = harvested(spark, portal(broken=lambda url, action, p: "two" in url and action == "organization_list"))
    assert [r["site_name"] for r in got.listing_pages.where("not answered").collect()] == ["Canada Test"]
    assert {r["site_name"] for r in got.organizations.collect()} == {"Toronto Test"}


def test_a_portal_without_a_count_is_never_complete(spark):
    got = harvested(spark, portal(broken=lambda url, action, p: "two" in url and action == "package_search" and p["rows"] == 0))
    assert [r["site_name"] for r in got.packages.where("not answered").collect()] == ["Canada Test"]


def recorded(spark, rows, pages):
    replies = [(i, *SITES[0], endpoint, key, position, status, None, body) for i, (endpoint, key, position, status, body) in enumerate(rows)]
    listings = [(i, SITES[0][0], offset, status, None, body) for i, (offset, status, body) in enumerate(pages)]
    return P.RecordedPortal(
        spark.createDataFrame(replies, f"reply_id long, {P.REPLY_SCHEMA}"),
        spark.createDataFrame(listings, "reply_id long, site_name string, page_offset long, status int, fetched_at timestamp, body string"),
    )


@pytest.mark.parametrize("attempts, failed", [(1, 2), (3, 1)])
def test_recorded_replies_come_one_attempt_at_a_time(spark, attempts, failed):
    again = recorded(spark, [("package_search", None, 0, 500, "{}"), ("package_search", None, 0, 200, "{}"), ("package_search", None, 1, 200, "cut off {")], [])
    sites = spark.createDataFrame(SITES[:1], SITE_SCHEMA)
    replies, ledger = P.Harvest(again, new_state_dir(spark, "harvest"), attempts).collect(again.package_pages(sites), "packages")
    assert ledger.where("not answered").count() == failed
    assert replies.count() == (2 if attempts == 1 else 3)


def test_organisations_of_failed_pages_are_not_asked_for(spark):
    show = [("organization_show", n, None, 200, json.dumps({"result": {"name": n}})) for n in ("a", "b")]
    known = recorded(spark, show, [(0, 200, '{"result": ["a", "gone"]}'), (2, 500, "{}")])
    got = catalogue.harvest_catalogue(known, spark.createDataFrame(SITES[:1], SITE_SCHEMA), new_state_dir(spark, "harvest"))
    assert {(r["request_key"], r["answered"]) for r in got.organizations.collect()} == {("a", True), ("gone", False)}
    assert got.listing_pages.where(~F.col("answered")).count() == 1
