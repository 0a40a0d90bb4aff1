"""Blocked prefix scan against a plain running aggregate."""

import random

from pyspark.sql import functions as F

from citylake.operators.scan import exclusive_prefix


def test_exclusive_prefix_across_blocks(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), o, rng.choice([None, 1, 5, 2])) for o in rng.sample(range(200), 60)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = exclusive_prefix(df, ["k"], "o", {"s": ("sum", F.coalesce("v", F.lit(0))), "m": ("max", F.col("v"))}, block=7)
    got = {(r["k"], r["o"]): (r["s"], r["m"]) for r in got.collect()}
    for k, o, _ in rows:
        earlier = [v for k2, o2, v in rows if k2 == k and o2 < o]
        vals = [v for v in earlier if v is not None]
        assert got[(k, o)] == (sum(vals), max(vals) if vals else None), (k, o)
