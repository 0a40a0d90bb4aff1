"""Streaming jobs: read landed messages as a stream, validate, conform and keep tables current."""

from __future__ import annotations

import datetime as dt
import math
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.operators import boards as BO
from citylake.operators import feeds as FD
from citylake.operators import predictions as PR
from citylake.operators import social as SO
from citylake.sources import messages as M
from citylake.sources import contracts as C
from citylake.streaming.tables import BatchTable, Board, KeyedTable

TWEET_MESSAGE_SCHEMA = "msg_seq bigint, received_at timestamp, payload string"
FEED_MESSAGE_SCHEMA = "msg_seq bigint, received_at timestamp, feed string, payload string"
PREDICTION_SCHEMA = f"{C.ARRIVAL}, received_at timestamp"
WEATHER_SCHEMA = C.WEATHER
HEART_RATE_SCHEMA = C.HEART_RATE
BATCHES_PER_RUN = 4


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema: str | T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet message files with a declared schema; each trigger takes a few new files.

    ``path`` is a folder of files, or one file (watched through its folder with a name filter).
    Unless ``files_per_trigger`` is given, a batch takes its share of all files there, so a run
    has at most ``BATCHES_PER_RUN`` batches and boards computed after each one cost a fixed
    multiple of the last, however many files have piled up.
    """
    if files_per_trigger is None:
        files_per_trigger = max(1, math.ceil(len(spark.read.schema(schema).parquet(path).inputFiles()) / BATCHES_PER_RUN))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, with a checkpoint for resumption.

    A batch that was interrupted comes again with the same number and the same rows.
    """
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append rows to a Parquet table with the file sink, whose log makes each batch land exactly once."""
    q = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    q.awaitTermination()


# Posts ---------------------------------------------------------------------------------------


class PostTables(NamedTuple):
    """What the post stream keeps: current posts, messages set aside with their problem, and the latest post of each user."""

    posts: KeyedTable
    quarantine: BatchTable
    handles: Board


def ingest_tweets(spark: SparkSession, source: str, state: str, schema: str | T.StructType = TWEET_MESSAGE_SCHEMA,
                  files_per_trigger: int | None = None, board: bool = False, zone: str = SO.DEFAULT_ZONE) -> PostTables:
    """Validate post messages, set bad ones aside, and keep the newest message of each post.

    With ``board`` the per-user latest-post board is computed after each batch: first which
    message holds each user's latest post, from a few narrow columns of all posts, then the
    board from these messages alone.
    ``state`` holds the checkpoint and all tables; running again with the same ``state``
    resumes where the last run stopped.
    """
    nothing = M.decode_tweets(spark.createDataFrame([], schema))
    posts = KeyedTable(f"{state}/posts", ["id"], lambda: [F.col("msg_seq").desc()], M.conform_tweets(nothing), reduce=False)
    quarantine = BatchTable(f"{state}/quarantine", nothing.drop("_v"))
    message = ["id", "msg_seq"]
    latest = Board(f"{state}/latest", lambda: SO.latest_by_user(posts.read()).select(message))
    handles = Board(f"{state}/handles", lambda: SO.twitter_handles(posts.read_all().join(latest.read(), message, "left_semi"), zone))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = M.decode_tweets(batch)
        quarantine.put(decoded.where(~F.col("valid")), batch_id)
        posts.put(M.conform_tweets(decoded), batch_id)
        if board:
            latest.refresh(batch_id)
            handles.refresh(batch_id)

    run_to_end(read_stream(spark, source, schema, files_per_trigger), f"{state}/checkpoint", on_batch)
    return PostTables(posts, quarantine, handles)


# Predictions ---------------------------------------------------------------------------------


def predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Keyed predictions: the newest publication wins per message_id."""
    def order() -> list:
        return PR.newest_message() + [F.col(c).asc_nulls_last() for c in PR.PREDICTION_COLUMNS]

    return KeyedTable(path, ["message_id"], order, PR.conform_predictions(spark.createDataFrame([], PREDICTION_SCHEMA)))


def ingest_predictions(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None,
                       after_batch: Callable[[int], None] = lambda batch_id: None) -> KeyedTable:
    """Keep the newest message of each prediction; ``after_batch`` runs once a batch is stored."""
    table = predictions_table(spark, f"{state}/predictions")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.put(PR.conform_predictions(batch), batch_id)
        after_batch(batch_id)

    run_to_end(read_stream(spark, source, PREDICTION_SCHEMA, files_per_trigger), f"{state}/checkpoint", on_batch)
    return table


def refresh_delay_board(spark: SparkSession, source: str, state: str, scheduled: DataFrame, stop_map: DataFrame,
                        as_of=PR.DEFAULT_AS_OF, zone: str = SO.DEFAULT_ZONE, files_per_trigger: int | None = None) -> Board:
    """Keep the delay board current: after each batch, store its predictions and compute the board anew.

    Each ``as_of`` has a board of its own. A run without new predictions computes it too, since
    the schedule may have changed. The schedule side stays the same during a run, so it is
    written once and read back by every batch.
    """
    schedule = f"{state}/scheduled-{uuid.uuid4().hex}"
    scheduled.write.parquet(schedule)
    table = predictions_table(spark, f"{state}/predictions")

    def derive() -> DataFrame:
        known = table.read(lambda stored: BO.messages_that_count(stored, PR._as_instant(as_of)))
        predicted = PR.next_predicted_arrivals(known, stop_map, as_of)
        return PR.delay_rows(predicted, spark.read.parquet(schedule), as_of, zone)

    board = Board(f"{state}/board-{re.sub('[^0-9A-Za-z]+', '-', str(as_of))}", derive)
    seen: list[int] = []

    def after_batch(batch_id: int) -> None:
        board.refresh(batch_id)
        seen.append(batch_id)

    ingest_predictions(spark, source, state, files_per_trigger, after_batch)
    if not seen:
        board.refresh()
    return board


class BoardHistory(NamedTuple):
    """All messages received, and the boards that each batch computed; for each hour those of the latest batch count."""

    messages: BatchTable
    boards: BatchTable

    def read(self) -> DataFrame:
        boards = self.boards.read()
        newest = boards.groupBy("board_at").agg(F.max("_batch").alias("_batch"))
        return boards.join(newest, ["board_at", "_batch"], "left_semi").where("stop_tag is not null").drop("_batch")


def delay_board_history(spark: SparkSession, source: str, state: str, stop_map: DataFrame, schedule: dict[str, DataFrame],
                        zone: str = SO.DEFAULT_ZONE, files_per_trigger: int | None = None) -> BoardHistory:
    """Keep the delay board of every full hour between the first and the last message, by the clock of their receipt.

    A batch can only change boards from its earliest message on, and adds those up to its
    latest; these hours are computed anew. So the result is the same however the stream is
    cut, also when messages come out of order.
    """
    columns = [*PR.PREDICTION_COLUMNS, "received_at"]
    messages = BatchTable(f"{state}/messages", PR.conform_predictions(spark.createDataFrame([], PREDICTION_SCHEMA)).select(columns))
    no_hours = spark.createDataFrame([], "board_at timestamp")

    def boards_of(hours: DataFrame, batch_id: int, since: dt.datetime | None = None) -> DataFrame:
        """The boards of ``hours``, none before ``since``; an hour with an empty board has one row without a stop."""
        known = messages.read() if since is None else BO.messages_that_count(messages.read(), F.lit(since))
        return hours.join(BO.delay_boards(known, hours, stop_map, schedule, zone), "board_at", "left").withColumn("_batch", F.lit(batch_id))

    history = BoardHistory(messages, BatchTable(f"{state}/boards", boards_of(no_hours, 0)))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        messages.put(PR.conform_predictions(batch), batch_id)
        since = messages.read_batch(batch_id).agg(F.min("received_at")).first()[0]
        span = messages.read().agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        hours = span.select(F.explode(BO.hours_between(F.col("first"), F.col("last"))).alias("board_at")).where(F.col("board_at") >= F.lit(since))
        stored = f"{state}/hours-{uuid.uuid4().hex}"
        hours.write.parquet(stored)
        history.boards.put(boards_of(spark.read.parquet(stored), batch_id, since), batch_id)

    run_to_end(read_stream(spark, source, PREDICTION_SCHEMA, files_per_trigger), f"{state}/checkpoint", on_batch)
    return history


# Sensor feeds --------------------------------------------------------------------------------


def ingest_weather(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None) -> str:
    """Append flattened weather observations; returns the table path."""
    out = f"{state}/observations"
    append_stream(FD.flatten_weather(read_stream(spark, source, WEATHER_SCHEMA, files_per_trigger)), out, f"{state}/checkpoint")
    return out


def ingest_heart_rate(spark: SparkSession, source: str, state: str, zone: str = "UTC", files_per_trigger: int | None = None) -> str:
    """Append one heartbeat row per intraday sample; returns the table path."""
    out = f"{state}/heartbeats"
    append_stream(FD.explode_heartbeats(read_stream(spark, source, HEART_RATE_SCHEMA, files_per_trigger), zone), out, f"{state}/checkpoint")
    return out


def _station_order() -> list:
    return [F.col("dateTime").desc(), F.col("temperature").desc_nulls_last(), F.col("windSpeed").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in FD.FLAT_WEATHER_COLUMNS if c not in ("dateTime", "temperature", "windSpeed")]]


def latest_weather_by_station(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None) -> KeyedTable:
    """Keep one current observation per station; a late reply with an older dt never replaces it."""

    def observations(replies: DataFrame) -> DataFrame:
        return replies.select(F.col("id").alias("station_id"), *FD._flat_weather_exprs())

    table = KeyedTable(f"{state}/stations", ["station_id"], _station_order, observations(spark.createDataFrame([], WEATHER_SCHEMA)))
    run_to_end(read_stream(spark, source, WEATHER_SCHEMA, files_per_trigger), f"{state}/checkpoint",
               lambda batch, batch_id: table.put(observations(batch), batch_id))
    return table


# All feeds from one stream -------------------------------------------------------------------


class FeedTables(NamedTuple):
    """Typed tables of the mixed feed, the messages set aside, and how many messages each batch held by feed and problem."""

    predictions: KeyedTable
    observations: BatchTable
    heartbeats: BatchTable
    quarantine: BatchTable
    verdicts: BatchTable

    def report(self) -> DataFrame:
        """Per feed: messages, malformed and incomplete ones, and the rows that its table holds."""
        held = None
        for feed, table in (("arrival", self.predictions), ("weather", self.observations), ("heart_rate", self.heartbeats)):
            rows = table.read().agg(F.count(F.lit(1)).alias("table_rows")).withColumn("feed", F.lit(feed))
            held = rows if held is None else held.unionByName(rows)
        counted = self.verdicts.read().groupBy("feed").agg(
            F.sum("messages").alias("messages"),
            *[F.coalesce(F.sum(F.when(F.col("problem") == p, F.col("messages"))), F.lit(0)).alias(p) for p in ("malformed", "incomplete")],
        )
        return counted.join(held, "feed", "left").select("feed", "messages", "malformed", "incomplete", F.coalesce("table_rows", F.lit(0)).alias("table_rows"))


def ingest_feed_messages(spark: SparkSession, source: str, state: str, zone: str = "UTC", files_per_trigger: int | None = None) -> FeedTables:
    """Decode the mixed raw feed and fill a typed table per feed, all from one stream.

    Every table stores a batch under its number, so after a stop in the middle of a batch
    the next run with the same ``state`` completes all of them and counts nothing twice.
    """
    nothing = C.check_feed_messages(spark.createDataFrame([], FEED_MESSAGE_SCHEMA))
    verdict = ["feed", "problem"]

    def observed(checked: DataFrame) -> DataFrame:
        return FD.flatten_weather(C.typed_messages(checked, "weather"))

    def beats(checked: DataFrame) -> DataFrame:
        return FD.explode_heartbeats(C.typed_messages(checked, "heart_rate"), zone)

    tables = FeedTables(
        predictions_table(spark, f"{state}/predictions"), BatchTable(f"{state}/observations", observed(nothing)),
        BatchTable(f"{state}/heartbeats", beats(nothing)), BatchTable(f"{state}/quarantine", nothing.drop("valid", "source_id", "event_at")),
        BatchTable(f"{state}/verdicts", nothing.groupBy(*verdict).agg(F.count(F.lit(1)).alias("messages"))),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        checked = C.check_feed_messages(batch).persist()
        tables.predictions.put(PR.conform_predictions(C.typed_messages(checked, "arrival")), batch_id)
        tables.observations.put(observed(checked), batch_id)
        tables.heartbeats.put(beats(checked), batch_id)
        tables.quarantine.put(checked.where("not valid"), batch_id)
        tables.verdicts.put(checked.groupBy(*verdict).agg(F.count(F.lit(1)).alias("messages")), batch_id)
        checked.unpersist()

    run_to_end(read_stream(spark, source, FEED_MESSAGE_SCHEMA, files_per_trigger), f"{state}/checkpoint", on_batch)
    return tables
