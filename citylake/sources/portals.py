"""Harvesting open-data portals request by request: every request is kept with what became of it.

A portal answers a table of requests with a table of replies. ``HttpPortal`` calls the
portals' web interface from executors; ``RecordedPortal`` gives the replies of an earlier
harvest again, so that a load can be repeated without asking anyone.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.json import is_object
from citylake.sources.harvest import portals

PAGE_SIZE = 1000
ATTEMPTS = 3
SITE = ["site_name", "api_url", "site_url", "portal_url"]
REQUEST = ["site_name", "endpoint", "request_key", "position"]
REPLY_SCHEMA = (
    "site_name string, api_url string, site_url string, portal_url string, endpoint string, request_key string, "
    "position bigint, status int, fetched_at timestamp, body string"
)

Fetcher = Callable[[str, str, dict], tuple[int, str]]


class Portal(Protocol):
    """Replies have the columns of ``REPLY_SCHEMA`` and a ``reply_id``; a listing gives one reply per package."""

    def organization_pages(self, sites: DataFrame) -> DataFrame:
        """Requests for the pages of each site's organisation listing."""

    def package_pages(self, sites: DataFrame) -> DataFrame:
        """Requests for all packages of each site."""

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Replies to the requests, asked for the ``attempt``-th time from 0; some may have none."""


def request(asked: DataFrame, endpoint: str, /, key: Column | None = None, position: Column | None = None,
            expected: Column | None = None, **params: Column) -> DataFrame:
    """One request per row of ``asked``, which has the site columns; ``expected`` is how many items its answer should hold."""
    return asked.select(
        *SITE, F.lit(endpoint).alias("endpoint"), (F.lit(None) if key is None else key).cast("string").alias("request_key"),
        (F.lit(None) if position is None else position).cast("bigint").alias("position"),
        F.to_json(F.struct(*[v.alias(k) for k, v in params.items()])).alias("params") if params else F.lit("{}").alias("params"),
        (F.lit(1) if expected is None else expected).cast("bigint").alias("expected"),
    )


def http_fetch(api_url: str, action: str, params: dict, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``<api_url><action>?params``; (status, body). Status 0 when the portal cannot be reached."""
    url = api_url + action + ("?" + urllib.parse.urlencode(params) if params else "")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (OSError, TimeoutError) as err:
        return 0, str(err)


class HttpPortal:
    """Portals asked over the web from executors, at most ``parallelism`` calls at a time."""

    def __init__(self, fetcher: Fetcher = http_fetch, parallelism: int = 8, page_size: int = PAGE_SIZE, wait: float = 2.0):
        self.fetcher, self.parallelism, self.page_size, self.wait = fetcher, parallelism, page_size, wait

    def _call(self, requests: DataFrame, attempt: int) -> DataFrame:
        fetcher, pause = self.fetcher, self.wait * attempt

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            time.sleep(pause)
            for batch in batches:
                for row in batch.to_dict("records"):  # one reply at a time, so a task never holds many
                    status, body = fetcher(row["api_url"], row["endpoint"], json.loads(row.pop("params")))
                    reply = row | {"status": status, "fetched_at": pd.Timestamp.now(tz="UTC"), "body": body}
                    yield pd.DataFrame([reply]).astype({"position": "Int64"})

        return requests.drop("expected").repartition(self.parallelism).mapInPandas(run, REPLY_SCHEMA)

    def organization_pages(self, sites: DataFrame) -> DataFrame:
        return request(sites, "organization_list", position=F.lit(0))

    def package_pages(self, sites: DataFrame) -> DataFrame:
        """Pages up to the count that each portal tells. Without a count only the first page is asked for, and never counts as complete."""
        told = F.get_json_object("body", "$.result.count").try_cast("bigint")
        counted = self._call(request(sites, "package_search", rows=F.lit(0)), 0).select(*SITE, told.alias("n")).where("n is null or n > 0")
        last = F.coalesce(F.ceil(F.col("n") / self.page_size) - 1, F.lit(0).cast("bigint"))
        pages = counted.select(*SITE, "n", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("page"))
        start = F.col("page") * self.page_size
        return request(pages, "package_search", position=start, expected=F.when(F.col("n").isNotNull(), F.least(F.lit(self.page_size), F.col("n") - start)),
                       start=start, rows=F.lit(self.page_size))

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        replies = self._call(requests, attempt)
        listed = F.from_json(F.get_json_object("body", "$.result.results"), "array<string>")
        is_page = (F.col("endpoint") == "package_search") & (F.col("status") == 200) & listed.isNotNull()
        items = replies.select("*", F.posexplode(F.when(is_page, listed).otherwise(F.array("body"))).alias("_i", "_item"))
        rows = items.withColumn("body", F.col("_item")).withColumn("position", F.col("position") + F.col("_i")).drop("_i", "_item")
        return rows.withColumn("reply_id", F.monotonically_increasing_id() + F.lit(attempt << 53))


class RecordedPortal:
    """The portals as they answered before: the first reply to a request at the first attempt, the next one at the next.

    ``listings`` holds pages of organisation names (``page_offset``), ``replies`` everything else.
    """

    def __init__(self, replies: DataFrame, listings: DataFrame):
        sites = portals(replies)
        pages = listings.join(sites, "site_name").select(
            *SITE, F.lit("organization_list").alias("endpoint"), F.lit(None).cast("string").alias("request_key"),
            F.col("page_offset").alias("position"), "status", "fetched_at", "body", "reply_id")
        asked = F.when(F.col("endpoint") == "package_search", F.col("position"))
        known = replies.withColumn("position", asked).select(pages.columns).unionByName(pages)
        self.replies = known.withColumn("_attempt", F.row_number().over(Window.partitionBy(*REQUEST).orderBy("reply_id")) - 1)

    def _pages(self, sites: DataFrame, endpoint: str) -> DataFrame:
        asked = self.replies.where(F.col("endpoint") == endpoint).select("site_name", "position").distinct()
        return request(sites.join(asked, "site_name"), endpoint, position=F.col("position"))

    def organization_pages(self, sites: DataFrame) -> DataFrame:
        return self._pages(sites, "organization_list")

    def package_pages(self, sites: DataFrame) -> DataFrame:
        return self._pages(sites, "package_search")

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        now = self.replies.where(F.col("_attempt") == attempt).drop("_attempt")
        return now.alias("r").join(requests.alias("q"), same_request("r", "q"), "left_semi")


def same_request(a: str, b: str) -> Column:
    match = F.lit(True)
    for c in REQUEST:
        match = match & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return match


def succeeded(replies: DataFrame) -> DataFrame:
    """Replies with status 200 and a JSON object as body."""
    parsed = replies.where("status = 200").withColumn("_v", F.try_parse_json("body"))
    return parsed.where(is_object("_v")).drop("_v")


class Harvest:
    """Lands the replies of a portal under ``path`` and keeps account of the requests.

    A request is answered once its successful replies hold all that was expected. Until
    then it is asked again, ``attempts`` times in all; afterwards it is reported as
    failed, and whatever else was answered is used all the same.
    """

    def __init__(self, portal: Portal, path: str, attempts: int = ATTEMPTS):
        self.portal, self.path, self.attempts = portal, path, attempts

    def collect(self, requests: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """(replies, requests with ``answered``) of one kind; every reply lands before anything of it is read."""
        spark = requests.sparkSession
        requests.distinct().write.parquet(f"{self.path}/requests/{name}")
        asked = spark.read.parquet(f"{self.path}/requests/{name}")
        waiting, landed = asked, f"{self.path}/replies/{name}"
        for attempt in range(self.attempts):
            self.portal.ask(waiting, attempt).write.parquet(f"{landed}/attempt={attempt}")
            replies = spark.read.parquet(landed).drop("attempt")
            ledger = self._settle(asked, replies)
            waiting = ledger.where("not answered").drop("answered")
            if waiting.isEmpty():
                break
        return replies, ledger

    def _settle(self, asked: DataFrame, replies: DataFrame) -> DataFrame:
        """The requests with ``answered``. A page's packages lie behind the position that was asked for."""
        size = getattr(self.portal, "page_size", 1)
        start = F.when(F.col("endpoint") == "package_search", F.col("position") - F.col("position") % size).otherwise(F.col("position"))
        items = succeeded(replies).select("site_name", "endpoint", "request_key", start.alias("start"), "position").distinct()
        received = items.groupBy("site_name", "endpoint", "request_key", F.col("start").alias("position")).agg(F.count("*").alias("received"))
        answered = F.coalesce(F.col("r.received") >= F.col("q.expected"), F.lit(False))
        return asked.alias("q").join(received.alias("r"), same_request("q", "r"), "left").select("q.*", answered.alias("answered"))
