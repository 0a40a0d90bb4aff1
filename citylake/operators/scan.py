"""Running aggregates over ordered rows without putting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def exclusive_prefix(
    df: DataFrame, keys: Sequence[str], order: str, values: dict[str, tuple[str, Column]], block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add, per row, ``sum`` or ``max`` of each value over the rows of its ``keys`` group with a smaller ``order``.

    Blocked scan: rows are cut into blocks of ``block`` consecutive order values;
    block totals are aggregated map-side and scanned per group (one row per block),
    then rows are scanned within their block. No task holds more than one block of
    a group, however large the group. ``order`` must be a non-negative integer
    column, unique within a group.
    """
    keys = list(keys)
    blk = F.floor(F.col(order) / block)
    staged = df.withColumn("_blk", blk)
    for name, (_, expr) in values.items():
        staged = staged.withColumn(f"_x_{name}", expr)
    aggs = {"sum": F.sum, "max": F.max}
    totals = staged.groupBy(*keys, "_blk").agg(*[aggs[k](f"_x_{n}").alias(f"_t_{n}") for n, (k, _) in values.items()])
    before_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, "_blk", *[aggs[k](f"_t_{n}").over(before_blocks).alias(f"_p_{n}") for n, (k, _) in values.items()])
    before_rows = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = staged.select("*", *[aggs[k](f"_x_{n}").over(before_rows).alias(f"_w_{n}") for n, (k, _) in values.items()])
    joined = within.join(prior, [*keys, "_blk"], "left")
    out = []
    for n, (k, _) in values.items():
        if k == "sum":
            out.append((F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.coalesce(F.col(f"_w_{n}"), F.lit(0))).alias(n))
        else:
            out.append(F.greatest(F.col(f"_p_{n}"), F.col(f"_w_{n}")).alias(n))
    drop = ["_blk"] + [f"_{p}_{n}" for n in values for p in ("x", "w", "p")]
    return joined.select("*", *out).drop(*drop)
