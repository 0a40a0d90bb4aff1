"""Post messages: contract checks, conforming and the keyed posts table."""

import datetime as dt
import json

from citylake.operators import social as SO
from citylake.sources import messages as M

# Made-up post payloads for the tests.
BASE = {
    "created_at": "Mon Jan 15 17:00:00 +0000 2024", "id": "1", "text": "hello", "favorited": False, "retweeted": False,
    "lang": "en", "timestamp_ms": "1705338000000", "quote_count": 1, "reply_count": 2, "retweet_count": 3,
    "favorite_count": 4, "user_id": 7, "user_name": "A Rider", "user_screen_name": "rider", "user_location": "Toronto",
    "user_url": None, "user_description": None, "user_translator_type": None, "user_protected": False,
    "user_verified": False, "user_followers_count": 5, "user_friends_count": 6, "user_listed_count": 7,
    "user_favourites_count": 8, "user_statuses_count": 9, "user_created_at": "Tue Mar 01 10:48:00 +0000 2012",
    "user_geo_enabled": False, "user_contributors_enabled": False, "user_is_translator": False,
    "user_default_profile": True, "in_reply_to_id": None, "in_reply_to_screen_name": None,
    "in_reply_to_user_id": None, "retweet_of_id": None,
}


def payload(**over):
    d = dict(BASE)
    for k, v in over.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def messages(spark, payloads):
    t = dt.datetime(2024, 1, 15)
    return spark.createDataFrame([(i, t, p) for i, p in enumerate(payloads)], "msg_seq bigint, received_at timestamp, payload string")


def test_decode_flags(spark):
    rows = [
        payload(),
        '{"id": "2", "text": ',  # truncated
        "[1, 2]",
        payload(user_id=...),
        payload(user_screen_name=None),
        payload(quote_count=1.5),
        payload(user_url=5),
        payload(in_reply_to_user_id="12"),
        payload(timestamp_ms="17e5"),
        payload(extra_key={"x": 1}, full_text="long"),
        payload(quote_count=5.0),
    ]
    got = {r["msg_seq"]: (r["valid"], r["problem"]) for r in M.decode_tweets(messages(spark, rows)).collect()}
    assert got[0] == (True, None)
    assert got[1] == (False, "malformed")
    assert got[2] == (False, "malformed")
    for i in (3, 4, 5, 6, 7, 8, 10):
        assert got[i] == (False, "incomplete"), i
    assert got[9] == (True, None)


def test_conform_and_latest(spark):
    rows = [
        payload(id="1", text="old", quote_count=3_000_000_000, possibly_sensitive="yes"),
        payload(id="1", text="new", in_reply_to_user_id=99, possibly_sensitive=True, hashtags="a,b"),
        payload(id="2", full_text="full"),
    ]
    conformed = M.conform_tweets(M.decode_tweets(messages(spark, rows)))
    by_seq = {r["msg_seq"]: r for r in conformed.collect()}
    assert by_seq[0]["quote_count"] is None and by_seq[0]["possibly_sensitive"] is None
    assert by_seq[1]["in_reply_to_user_id"] == "99" and by_seq[1]["hashtags"] == "a,b"
    assert by_seq[0]["timestamp_ms"] == dt.datetime(2024, 1, 15, 17, 0)
    latest = {r["id"]: r["text"] for r in M.latest_posts(conformed).collect()}
    assert latest == {"1": "new", "2": "hello"}


def test_handles_filter(spark):
    rows = [
        payload(id="1", user_id=1, user_screen_name="TTCnotices", timestamp_ms="1"),
        payload(id="2", user_id=2, user_screen_name="TTChelps", possibly_sensitive=False, timestamp_ms="2"),
        payload(id="3", user_id=3, user_screen_name="rider", possibly_sensitive=True, timestamp_ms="3"),
        payload(id="4", user_id=3, user_screen_name="rider", possibly_sensitive=False, timestamp_ms="2"),
    ]
    posts = M.latest_posts(M.conform_tweets(M.decode_tweets(messages(spark, rows))))
    plain = {r["id"] for r in SO.twitter_handles(posts).collect()}
    fixed = {r["id"] for r in SO.twitter_handles(posts, corrected=True).collect()}
    assert plain == {"1", "4"}
    assert fixed == {"4"}


def test_report_types(spark):
    rows = [payload(id="1", in_reply_to_id="9", retweet_of_id="8", in_reply_to_user_id=5), payload(id="2", retweet_of_id="8"), payload(id="3")]
    posts = M.latest_posts(M.conform_tweets(M.decode_tweets(messages(spark, rows))))
    rep = {r["id"]: r for r in SO.tweet_report(posts).collect()}
    assert [rep[i]["tweet_type"] for i in "123"] == ["reply", "retweet", "first"]
    assert rep["1"]["quote_count"] == "5"
    fixed = {r["id"]: r for r in SO.tweet_report(posts, corrected=True).collect()}
    assert fixed["1"]["quote_count"] == 1 and fixed["1"]["in_reply_to_user_id"] == "5"
