"""Rider-post jobs: decode, conform, keyed posts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.operators import social as SO
from citylake.session import new_state_dir
from citylake.sources import messages as M
from citylake.sources.tables import read_table

DEFAULT_ZONE = SO.DEFAULT_ZONE


def decode_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Flag malformed and incomplete post messages; invalid ones are written whole to a quarantine table."""
    decoded = M.decode_tweets(read_table(spark, root, "tweet_messages")).drop("_v")
    path = new_state_dir(spark, "tweet-decode")
    decoded.write.parquet(f"{path}/decoded")
    stored = spark.read.parquet(f"{path}/decoded")
    stored.where("not valid").write.parquet(f"{path}/quarantine")
    return stored.drop("payload")


def conform_tweets(spark: SparkSession, root: str) -> DataFrame:
    return M.conform_tweets(M.decode_tweets(read_table(spark, root, "tweet_messages")))


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The keyed posts table in batch form: one row per id, newest message winning."""
    return M.latest_posts(M.conform_tweets(M.decode_tweets(read_table(spark, root, "tweet_messages"))))


def tweet_report(spark: SparkSession, root: str) -> DataFrame:
    return SO.tweet_report(posts(spark, root))


def tweet_report_corrected(spark: SparkSession, root: str) -> DataFrame:
    return SO.tweet_report(posts(spark, root), corrected=True)


def twitter_handles(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return SO.twitter_handles(posts(spark, root), zone)


def twitter_handles_corrected(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return SO.twitter_handles(posts(spark, root), zone, corrected=True)


def official_tweet_daily_counts(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return SO.official_tweet_daily_counts(tweet_report(spark, root), zone)
