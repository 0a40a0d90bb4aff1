"""Dropped lines against a plain pass over the documents in order."""

import random

import pytest
from pyspark.sql import functions as F

from citylake.llm.line_runs import SPACE, SeenLines, drop_repeated_lines
from citylake.session import new_state_dir

SCHEMA = "doc_id long, text string, n_lines string, lang string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACE).translate(LOWER)


def brute_force(rows):
    held = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                held.setdefault(key(line), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or held[key(x)] == doc_id]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Documents of lines that many share, one of them in a third of all."""
    rng = random.Random(seed)
    pool = [f"Shared line number {i} été" for i in range(40)] + ["short", "", "  ", "ÉTÉ À PARIS", "été à paris"]
    rows = []
    for i in range(200):
        lines = [rng.choice(pool) for _ in range(rng.randrange(6))] + [f"only here {i}"] * rng.randrange(3)
        lines += ["This line is everywhere"] * (i % 3 == 0)
        rng.shuffle(lines)
        rows.append((i, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", " \r"]) for x in lines), "old", "en"))
    return [*rows, (500, None, None, None), (501, "", None, None), (None, "This line is everywhere\nand one of its own", None, None), rows[7]]


@pytest.mark.parametrize("batches", [1, 5])
def test_equals_a_pass_in_order(spark, batches):
    rows = made_up_rows(batches)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = drop_repeated_lines(table, new_state_dir(spark, "lines"), batches=batches)
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("lang").collect()), key=str) == brute_force(rows)


def test_runs_are_compacted_and_keep_later_batches_out(spark):
    seen = SeenLines(spark, new_state_dir(spark, "lines"), fan=2)
    one = "doc_id long, text string"
    for k in range(5):
        batch = spark.createDataFrame([(k, f"the common first line\nline of batch {k} alone")], one)
        assert seen.add(batch).first()["n_dropped"] == (k > 0)
    assert [len(level) for level in seen.levels] == [1, 0, 1]
    hashes = seen.levels[0][0].union(seen.levels[2][0])
    assert hashes.count() == hashes.distinct().count() == 6


def test_joins_read_runs_in_place(spark):
    """A stored run is neither shuffled nor broadcast when a batch meets it."""
    seen = SeenLines(spark, new_state_dir(spark, "lines"))
    seen.add(spark.createDataFrame([(1, "a line to remember")], "doc_id long, text string"))
    run = seen.levels[0][0]
    batch = spark.range(10).select(F.xxhash64("id").alias("_hash"), F.xxhash64("id").alias("_hash2"))
    plan = batch.groupBy("_hash", "_hash2").count().join(run.hint("merge"), ["_hash", "_hash2"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan


def test_empty_table_and_odd_rows(spark, docs, no_docs):
    assert drop_repeated_lines(no_docs, new_state_dir(spark, "lines")).count() == 0
    assert drop_repeated_lines(docs, new_state_dir(spark, "lines")).count() == docs.count()
