"""Rider-post reports: the post report, the per-user handle board and official-account counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.times import DEFAULT_ZONE, local_date
from citylake.operators.ranking import first_per_group

# The transit agency's official accounts, matched case-sensitively.
OFFICIAL_ACCOUNTS = ["TTCnotices", "TTChelps", "TTCNewsroom", "TTCplanning"]
NOTICE_ACCOUNT = "TTCnotices"

_REPORT_TAIL = [
    "user_name", "retweet_of_id", "in_reply_to_id", "in_reply_to_screen_name", "quote_count", "reply_count",
    "retweet_count", "favorite_count", "user_url", "user_location", "user_followers_count", "user_favourites_count",
    "user_verified", "user_statuses_count", "user_created_at", "hashtags", "user_protected", "possibly_sensitive",
    "id", "timestamp_ms",
]

HANDLE_COLUMNS = [
    "user_screen_name", "user_twitter_handle", "user_name", "user_url", "user_location", "user_followers_count",
    "user_favourites_count", "user_location_clean", "user_verified", "user_statuses_count", "user_created_at",
    "hashtags", "user_protected", "possibly_sensitive", "last_tweet", "id", "timestamp_ms",
]


def tweet_report(posts: DataFrame, corrected: bool = False, official: Sequence[str] = OFFICIAL_ACCOUNTS) -> DataFrame:
    """Every post with handle, content, link, official flags and type.

    The reporting view loses the quote count to a missing comma in its column list: its
    ``quote_count`` column carries ``in_reply_to_user_id``. ``corrected`` returns the
    real quote count and ``in_reply_to_user_id`` as a thirtieth column.
    """
    name = F.col("user_screen_name")
    is_retweet = F.col("retweet_of_id").isNotNull()
    is_reply = F.col("in_reply_to_id").isNotNull()
    head = [
        name,
        F.concat(F.lit("@"), name).alias("user_twitter_handle"),
        F.coalesce(F.col("full_text"), F.col("text")).alias("content"),
        F.concat(F.lit("https://www.twitter.com/"), name, F.lit("/status/"), F.col("id")).alias("tweet_url"),
        F.coalesce(name.isin(*official), F.lit(False)).alias("from_ttc"),
        F.coalesce(name == F.lit(NOTICE_ACCOUNT), F.lit(False)).alias("is_notice"),
        is_retweet.alias("is_retweet"),
        is_reply.alias("is_reply"),
        F.when(is_reply, F.lit("reply")).when(is_retweet, F.lit("retweet")).otherwise(F.lit("first")).alias("tweet_type"),
    ]
    tail = [
        (F.col("quote_count") if corrected else F.col("in_reply_to_user_id")).alias("quote_count") if c == "quote_count" else F.col(c)
        for c in _REPORT_TAIL
    ]
    extra = [F.col("in_reply_to_user_id")] if corrected else []
    return posts.select(*head, *tail, *extra)


def latest_by_user(posts: DataFrame, corrected: bool = False, official: Sequence[str] = OFFICIAL_ACCOUNTS) -> DataFrame:
    """The latest qualifying post of each user.

    The reporting view's filter lets official accounts through when the sensitivity flag
    is NULL; ``corrected`` excludes them whatever the flag.
    """
    sens = F.col("possibly_sensitive")
    name = F.col("user_screen_name")
    if corrected:
        keep = (sens.isNull() | (sens == F.lit(False))) & name.isNotNull() & ~name.isin(*official)
    else:
        keep = sens.isNull() | ((sens == F.lit(False)) & ~name.isin(*official))
    kept = posts.where(F.coalesce(keep, F.lit(False)))
    return first_per_group(kept, ["user_id"], [F.col("timestamp_ms").desc_nulls_last(), F.col("id").desc_nulls_last()])


def twitter_handles(posts: DataFrame, zone: str = DEFAULT_ZONE, corrected: bool = False, official: Sequence[str] = OFFICIAL_ACCOUNTS) -> DataFrame:
    """Latest qualifying post and profile per user; ``latest_by_user`` tells which posts qualify."""
    name = F.col("user_screen_name")
    latest = latest_by_user(posts, corrected, official)
    return latest.select(
        name,
        F.concat(F.lit("@"), name).alias("user_twitter_handle"),
        "user_name", "user_url", "user_location", "user_followers_count", "user_favourites_count",
        F.when(F.lower(F.col("user_location")).contains("toronto"), F.lit("Toronto, Ontario"))
        .otherwise(F.col("user_location")).alias("user_location_clean"),
        "user_verified", "user_statuses_count", "user_created_at", "hashtags", "user_protected", "possibly_sensitive",
        F.coalesce(F.col("full_text"), F.col("text")).alias("last_tweet"),
        "id",
        F.from_utc_timestamp(F.col("timestamp_ms"), zone).alias("timestamp_ms"),
    )


def official_tweet_daily_counts(report: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Posts, replies and reposts per official account and local day."""
    return (
        report.where(F.col("from_ttc"))
        .withColumn("local_date", local_date(F.col("timestamp_ms"), zone))
        .groupBy("user_screen_name", "local_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("tweet_type") == "reply", F.lit(1))).alias("replies"),
            F.count(F.when(F.col("tweet_type") == "retweet", F.lit(1))).alias("retweets"),
        )
    )
