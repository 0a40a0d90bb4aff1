"""Hard negatives against a search of all pairs, on made-up vectors with many equal scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from citylake.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def brute_force(rows, is_anchor):
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label, _ in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in usable.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -m) for m, i, own in scored if own != label and -30 * minus <= -100 * m <= -90 * minus]
            out += [(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(inside[:10], 1)]
    return sorted(out)


def made_up_rows(seed, count=300):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], 0 if rng.random() < 0.4 else rng.randrange(6), "x") for i in range(count)]
    rows[3] = (3, None, 1, "x")
    rows[4] = (4, [0.5, None, 0.5, 0.5], 1, "x")
    rows[5] = (5, [0.5, float("nan"), 0.5, 0.5], 1, "x")
    rows[6] = (6, [0.5, float("inf"), 0.5, 0.5], 1, "x")
    rows[20] = (20, [0.5, 0.5, 0.5, 0.5], None, None)
    rows[30] = (30, [0.0, 0.0, 0.0, 0.0], 2, "x")
    return [*rows, (None, [1.0, 1.0, 1.0, 1.0], 1, "x")]


@pytest.mark.parametrize("cell", [40, 32_768])
def test_equals_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(H, "CELL_ROWS", cell)
    rows = made_up_rows(cell)
    table = spark.createDataFrame([*rows, rows[10]], SCHEMA)
    got = H.mine_hard_negatives(table, F.col("id") % 10 == 0)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 500


def test_best_takes_the_first_of_equal_scores():
    scores = H.np.array([[5, 7, 5, 5, 9], [1, 1, 1, 1, 1]])
    allowed = H.np.array([[True, True, True, True, False], [False, True, False, True, True]])
    assert H._best(scores, allowed, 2).tolist() == [[True, True, False, False, False], [False, True, False, True, False]]


def test_large_components_stay_exact(spark):
    big = float(2**30)
    rows = [(i, [big, float(i)], i % 2, "x") for i in range(6)]
    got = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0, scale=1, window=(30, 100))
    assert {r["positive_score"] for r in got.collect()} == {2**60}


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.mine_hard_negatives(empty, F.col("id") % 10 == 0).collect() == []
    lone = spark.createDataFrame([(10, [1.0], 1, None), (11, [1.0], 2, None)], SCHEMA)
    assert H.mine_hard_negatives(lone, F.col("id") % 10 == 0).collect() == []
