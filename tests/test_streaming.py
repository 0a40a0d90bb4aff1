"""Streams end equal to their batch results, whatever the batch boundaries, and resume after a stop."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citylake.operators import predictions as PR
from citylake.operators import social as SO
from citylake.plans import transit
from citylake.session import new_state_dir
from citylake.sources import messages as M
from citylake.streaming import ingest as IN


@pytest.fixture
def state(spark):
    return new_state_dir(spark, "stream-test")


def _split_files(spark, df, parts, order_col):
    folder = new_state_dir(spark, "stream-source")
    n = df.count()
    ordered = df.withColumn("_r", F.row_number().over(Window.orderBy(order_col)))
    step = max(1, n // parts + 1)
    for i in range(parts):
        ordered.where((F.col("_r") > i * step) & (F.col("_r") <= (i + 1) * step)).drop("_r").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_predictions_stream_equals_batch_and_resumes(spark, data_dir, state):
    src = spark.read.parquet(f"{data_dir}/odd/arrival_predictions.parquet")
    folder = _split_files(spark, src, 3, "received_at")
    table = IN.ingest_predictions(spark, f"{folder}/*", state, files_per_trigger=1)
    taken = table.batches()
    assert len(taken) >= 3
    # Running again with the same state resumes: nothing new, nothing changes.
    table = IN.ingest_predictions(spark, f"{folder}/*", state, files_per_trigger=1)
    assert table.batches() == taken
    assert _same(table.read().select(*PR.PREDICTION_COLUMNS), PR.keyed_predictions(PR.conform_predictions(src)))


def test_the_post_board_is_computed_a_few_times_only(spark, state):
    source = new_state_dir(spark, "stream-source")
    # Made-up messages, none of them a post.
    spark.range(0, 12, numPartitions=6).selectExpr("id as msg_seq", "current_timestamp() as received_at", "'{}' as payload").write.parquet(source)
    tables = IN.ingest_tweets(spark, source, state, board=True)
    assert len(tables.handles.batches()) <= IN.BATCHES_PER_RUN and tables.quarantine.read().count() == 12


def _post(number, post, user, at, **more):
    """A made-up post message that keeps to the contract."""
    payload = {**dict.fromkeys(M.TWEET_REQUIRED_STRINGS, "made up"), **dict.fromkeys(M.TWEET_REQUIRED_BOOLEANS, False),
               **dict.fromkeys(M.TWEET_REQUIRED_INTEGERS, 1), "id": post, "user_id": user, "timestamp_ms": str(at), **more}
    return number, None, json.dumps(payload)


def test_the_post_board_moves_one_post_per_user(spark, state, monkeypatch):
    """Only latest posts go into the board, also when a later message changes or withdraws one, or comes before an older one."""
    batches = [
        [_post(1, "a", 1, 100), _post(2, "b", 1, 200), _post(3, "c", 2, 300), _post(9, "d", 3, 100), _post(4, "e", 3, 50)],
        [_post(5, "b", 1, 200, possibly_sensitive=True), _post(6, "c", 4, 300), _post(7, "f", 2, 10), _post(8, "d", 3, 900, text="older")],
        [_post(10, "g", 4, 400), _post(11, "h", 4, 350), _post(12, "a", 1, 100, text="newer")],
    ]
    source = new_state_dir(spark, "stream-source")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, IN.TWEET_MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/part{n}")
    moved, original = [], SO.twitter_handles
    with monkeypatch.context() as patched:
        patched.setattr(SO, "twitter_handles", lambda posts, zone: moved.append(posts.count()) or original(posts, zone))
        tables = IN.ingest_tweets(spark, f"{source}/*", state, files_per_trigger=1, board=True)
    assert len(tables.handles.batches()) == 3 and max(moved) == 4
    everything = M.conform_tweets(M.decode_tweets(spark.read.parquet(f"{source}/*")))
    assert _same(tables.handles.read(), original(M.latest_posts(everything)))
    assert {(r["id"], r["last_tweet"]) for r in tables.handles.read().collect()} == {("a", "newer"), ("f", "made up"), ("d", "made up"), ("g", "made up")}


def test_tweet_stream_equals_batch(spark, data_dir, state):
    src = spark.read.parquet(f"{data_dir}/odd/tweet_messages.parquet")
    folder = _split_files(spark, src, 2, "msg_seq")
    tables = IN.ingest_tweets(spark, f"{folder}/*", state, src.schema, board=True)
    assert _same(tables.posts.read().select(*M.TWEET_COLUMNS), M.latest_posts(M.conform_tweets(M.decode_tweets(src))))
    assert tables.quarantine.read().count() == M.decode_tweets(src).where(~F.col("valid")).count()


def test_empty_stream_gives_empty_tables(spark, state):
    source = new_state_dir(spark, "stream-source")
    spark.createDataFrame([], IN.TWEET_MESSAGE_SCHEMA).limit(0).write.parquet(source)
    tables = IN.ingest_tweets(spark, source, state, board=True)
    assert tables.posts.read().columns[2:] == M.TWEET_COLUMNS
    assert [t.read().count() for t in tables] == [0, 0, 0]


def test_each_instant_has_its_own_delay_board(spark, data_dir, state):
    root = f"{data_dir}/sf0.001"
    source = f"{root}/arrival_predictions.parquet"
    for as_of in ("2024-01-15 17:00:00", "2024-01-16 17:00:00"):
        board = IN.refresh_delay_board(spark, source, state, transit.next_scheduled_arrivals(spark, root, as_of), transit.stop_map(spark, root), as_of)
        assert _same(board.read(), transit.current_arrival_delay(spark, root, as_of))


def test_board_follows_a_new_schedule_without_new_predictions(spark, data_dir, state):
    root = f"{data_dir}/sf0.001"
    source, stops = f"{root}/arrival_predictions.parquet", transit.stop_map(spark, root)
    scheduled = transit.next_scheduled_arrivals(spark, root)
    assert IN.refresh_delay_board(spark, source, state, scheduled, stops).read().count() > 0
    assert IN.refresh_delay_board(spark, source, state, scheduled.limit(0), stops).read().count() == 0
