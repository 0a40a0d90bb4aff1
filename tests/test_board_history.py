"""Boards of all hours equal the board computed for each hour from the messages received by then."""

import pytest
from pyspark.sql import functions as F

from citylake.operators import predictions as PR
from citylake.plans import transit
from citylake.session import new_state_dir
from citylake.sources.gtfs import latest_gtfs
from citylake.streaming import ingest as IN
from tests.compare import rows_of

TABLES = ("trips", "stop_times", "stops", "routes", "calendar", "calendar_dates")


def history(spark, root, source, state):
    schedule = {t: latest_gtfs(spark, root, t) for t in TABLES}
    return IN.delay_board_history(spark, source, state, transit.stop_map(spark, root), schedule)


@pytest.fixture(scope="module")
def boards(spark, data_dir):
    root = f"{data_dir}/odd"
    return history(spark, root, f"{root}/arrival_predictions.parquet", new_state_dir(spark, "boards")).read().cache()


def test_each_board_knows_only_earlier_messages(spark, data_dir, boards):
    root = f"{data_dir}/odd"
    messages = PR.conform_predictions(spark.read.parquet(f"{root}/arrival_predictions.parquet")).cache()
    counts = {r["board_at"]: r["count"] for r in boards.groupBy("board_at").count().collect()}
    busiest = sorted(counts, key=counts.get)[-3:]
    for at in [*busiest, min(counts), max(counts)]:
        known = PR.keyed_predictions(messages.where(F.col("received_at") <= F.lit(at)), keep_received_at=True)
        predicted = PR.next_predicted_arrivals(known, transit.stop_map(spark, root), at, corrected=True)
        want = PR.delay_rows(predicted, transit.next_scheduled_arrivals_corrected(spark, root, at), at, corrected=True)
        assert sorted(map(str, rows_of(boards.where(F.col("board_at") == F.lit(at)).drop("board_at")))) == sorted(map(str, rows_of(want)))


def test_batches_in_any_order_give_the_same_boards(spark, data_dir, boards):
    root, folder = f"{data_dir}/odd", new_state_dir(spark, "board-source")
    messages = spark.read.parquet(f"{root}/arrival_predictions.parquet")
    for part in (2, 0, 1):
        messages.where(F.pmod(F.xxhash64("message_id"), F.lit(3)) == part).coalesce(1).write.parquet(f"{folder}/part{part}")
    got = history(spark, root, f"{folder}/*", new_state_dir(spark, "boards")).read()
    assert got.exceptAll(boards).count() == 0 and boards.exceptAll(got).count() == 0
