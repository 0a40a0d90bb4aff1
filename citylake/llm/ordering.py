"""Global order without a single task: ranges of a key, and row numbers over them."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INFINITY = float("inf")


def with_ranges(df: DataFrame, key: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the number of the range of ``key`` a row falls in, ranges holding about equally many rows.

    The bounds are approximate quantiles; there are at most ``ranges`` of them,
    four for each shuffle partition by default, so the driver holds a bounded list.
    Rows without a key fall in the first range.
    """
    ranges = ranges or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    splits = [-INFINITY, *sorted({float(c) for c in cuts or []}), INFINITY]
    staged = df.withColumn("_key_value", F.coalesce(F.col(key).cast("double"), F.lit(-INFINITY)))
    if len(splits) < 3:
        return staged.drop("_key_value").withColumn(name, F.lit(0))
    cut = Bucketizer(splits=splits, inputCol="_key_value", outputCol=name).transform(staged)
    return cut.withColumn(name, F.col(name).cast("int")).drop("_key_value")


def with_row_numbers(df: DataFrame, key: str, name: str, ties: list[Column] | None = None) -> DataFrame:
    """Add ``name``: the row's place from 0 in the order of ``key`` (null first), gapless over the whole table."""
    ranged = with_ranges(df, key, "_range")
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), *(ties or []))
    placed = ranged.withColumn("_place", F.row_number().over(within).cast("long") - 1)
    return (
        placed.join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_first") + F.col("_place"))
        .drop("_range", "_first", "_place")
    )
