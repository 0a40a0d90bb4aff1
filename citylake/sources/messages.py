"""Message contracts: decode JSON payloads, check them against a contract and conform types.

Payloads are parsed once into Spark's variant type, which keeps each value's JSON
type, so a contract check can tell a missing key from a null, a string from a
number, and an integer from a fraction, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.json import is_integer as is_integer_type
from citylake.functions.json import jget, jtext, jtype

# The post contract's required keys by JSON type.
TWEET_REQUIRED_STRINGS = ["created_at", "id", "text", "lang", "user_name", "user_screen_name", "user_created_at", "timestamp_ms"]
TWEET_REQUIRED_BOOLEANS = [
    "favorited", "retweeted", "user_protected", "user_verified", "user_geo_enabled",
    "user_contributors_enabled", "user_is_translator", "user_default_profile",
]
TWEET_REQUIRED_INTEGERS = [
    "quote_count", "reply_count", "retweet_count", "favorite_count", "user_id", "user_followers_count",
    "user_friends_count", "user_listed_count", "user_favourites_count", "user_statuses_count",
]
# Optional keys: may be absent or null, never mistyped.
TWEET_OPTIONAL_STRINGS = [
    "user_location", "user_url", "user_description", "user_translator_type", "in_reply_to_id",
    "in_reply_to_screen_name", "retweet_of_id",
]
TWEET_OPTIONAL_INTEGERS = ["in_reply_to_user_id"]

# Column order of the warehouse posts table.
TWEET_COLUMNS = [
    "id", "created_at", "text", "full_text", "favorited", "retweeted", "possibly_sensitive", "lang", "timestamp_ms",
    "quote_count", "reply_count", "retweet_count", "favorite_count", "user_id", "user_name", "user_screen_name",
    "user_location", "user_url", "user_description", "user_translator_type", "user_protected", "user_verified",
    "user_followers_count", "user_friends_count", "user_listed_count", "user_favourites_count",
    "user_statuses_count", "user_created_at", "user_geo_enabled", "user_contributors_enabled",
    "user_is_translator", "user_default_profile", "hashtags", "retweet_of_id", "in_reply_to_id",
    "in_reply_to_screen_name", "in_reply_to_user_id",
]
_INT_COLUMNS = {
    "quote_count", "reply_count", "retweet_count", "favorite_count", "user_followers_count", "user_friends_count",
    "user_listed_count", "user_favourites_count", "user_statuses_count",
}


def json_type(v: str, key: str) -> Column:
    return jtype(v, key)


def json_text(v: str, key: str) -> Column:
    return jtext(v, key)


def json_get(v: str, key: str, spark_type: str) -> Column:
    return jget(v, spark_type, key)


def parse_payload(col: Column) -> Column:
    """Variant of a JSON payload; NULL when the text is not valid JSON."""
    return F.try_parse_json(col)


def _tweet_checks(v: str) -> list[Column]:
    checks = []
    for k in TWEET_REQUIRED_STRINGS:
        checks.append(json_type(v, k) == "STRING")
    checks.append(json_text(v, "timestamp_ms").rlike("^\\d+$"))
    for k in TWEET_REQUIRED_BOOLEANS:
        checks.append(json_type(v, k) == "BOOLEAN")
    for k in TWEET_REQUIRED_INTEGERS:
        checks.append(is_integer_type(json_type(v, k)))
    for k in TWEET_OPTIONAL_STRINGS:
        t = json_type(v, k)
        checks.append(t.isNull() | t.isin("VOID", "STRING"))
    for k in TWEET_OPTIONAL_INTEGERS:
        t = json_type(v, k)
        checks.append(t.isNull() | (t == "VOID") | is_integer_type(t))
    return [F.coalesce(c, F.lit(False)) for c in checks]


def decode_tweets(messages: DataFrame) -> DataFrame:
    """Check each post message against the post contract.

    ``problem`` is NULL for a valid message, ``malformed`` when the payload is not a
    JSON object, else ``incomplete`` (a required key missing, null or mistyped, or
    an optional key mistyped). Identity columns are filled when readable. The
    variant column ``_v`` is kept for conforming.
    """
    v = "_v"
    # The variant comes out of a generator so it is computed once per row: as a plain
    # alias, a later filter on ``valid`` would inline the parse into every key check.
    parsed = messages.select("*", F.explode(F.array(parse_payload(F.col("payload")))).alias("_v"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    all_ok = F.lit(True)
    for c in _tweet_checks(v):
        all_ok = all_ok & c
    ts = json_text(v, "timestamp_ms")
    return parsed.select(
        "msg_seq", "received_at",
        (is_object & all_ok).alias("valid"),
        F.when(~is_object, F.lit("malformed")).when(~all_ok, F.lit("incomplete")).alias("problem"),
        F.when(is_object, json_text(v, "id")).alias("tweet_id"),
        F.when(is_object & is_integer_type(json_type(v, "user_id")), json_get(v, "user_id", "bigint")).alias("user_id"),
        F.when(is_object & ts.rlike("^\\d+$"), F.timestamp_millis(ts.try_cast("bigint"))).alias("tweeted_at"),
        "_v", "payload",
    )


def _valid_payload_schema() -> str:
    """Schema reading a valid payload in one pass: checked booleans as booleans, everything else as text.

    Text fields receive a JSON number's digits, so counts are range-checked after
    reading rather than failing the record.
    """
    fields = [f"`{c}`: {'boolean' if c in TWEET_REQUIRED_BOOLEANS else 'string'}" for c in TWEET_COLUMNS]
    return "struct<" + ", ".join(fields) + ">"


def conform_tweets(decoded: DataFrame) -> DataFrame:
    """Rows of the warehouse posts table for the valid messages; replays kept.

    Validity already fixes the JSON type of every contract key, so one
    ``from_json`` reads them all; only the three keys outside the contract
    (full_text, possibly_sensitive, hashtags) are type-checked through the variant.
    """
    v = "_v"
    p = F.from_json(F.col("payload"), _valid_payload_schema())
    cols = []
    for c in TWEET_COLUMNS:
        f = F.col("_p").getField(c)
        if c == "timestamp_ms":
            e = F.timestamp_millis(f.try_cast("bigint"))
        elif c in _INT_COLUMNS:
            e = f.try_cast("int")
        elif c == "user_id":
            e = f.try_cast("bigint")
        elif c == "possibly_sensitive":
            e = F.when(json_type(v, c) == "BOOLEAN", json_get(v, c, "boolean"))
        elif c in ("full_text", "hashtags"):
            e = F.when(json_type(v, c) == "STRING", f)
        else:
            e = f
        cols.append(e.alias(c))
    return decoded.where(F.col("valid")).select("msg_seq", "received_at", v, p.alias("_p")).select("msg_seq", "received_at", *cols)


def latest_posts(conformed: DataFrame) -> DataFrame:
    """The keyed posts table: one row per id from the message with the greatest msg_seq."""
    from citylake.operators.ranking import first_per_group

    return first_per_group(conformed, ["id"], [F.col("msg_seq").desc()]).select(*TWEET_COLUMNS)
