"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
BROADCAST_SOURCES = 10_000


def source_targets(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, weigh ``cycle`` in turn. Together the
    targets equal all sizes. A source's share by weight stops at ``most`` times its
    size; what is cut off goes to the others by weight. That is the filling of
    vessels to one level: with the sources ordered by the level at which they are
    full, the level is the first that leaves every later one below its brim.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int"))
    full = Window.orderBy("_brim", F.col("source").asc_nulls_last())
    upto, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = (
        sources.withColumn("weight", weight)
        .withColumn("_cap", most * F.col("source_size"))
        .withColumn("_brim", F.col("_cap") / F.col("weight"))
        .withColumn("_held", F.coalesce(F.sum("_cap").over(upto), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
        .withColumn("_level", (F.sum("source_size").over(every) - F.col("_held")) / F.col("_open"))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_brim"), F.col("_level"))).over(every))
    )
    target = F.least(F.col("_cap"), F.col("weight") * F.coalesce("_level", F.lit(float("inf"))))
    return capped.select("source", "source_size", "weight", target.alias("target"))


def _running(df: DataFrame, group: list[str], block: str, order: list[Column | str], size: Column) -> DataFrame:
    """Add ``_sum``: sizes up to and including a row in ``order``, rows of equal order counting together.

    Blocks are summed first, so that no task holds more than one block of a group.
    """
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*group, block).agg(F.sum(size).alias("_block_sum"))
    offsets = sums.select(*[F.col(c).alias(f"_o{c}") for c in [*group, block]], F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_offset"))
    same = F.lit(True)
    for c in [*group, block]:
        same = same & F.col(c).eqNullSafe(F.col(f"_o{c}"))
    upto = Window.partitionBy(*group, block).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_within", F.sum(size).over(upto)).join(offsets, same)
    return rows.withColumn("_sum", F.col("_within") + F.col("_offset")).drop("_within", *offsets.columns)


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """Add to each document how often the mix takes it, and its source's size and target.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (tokens). Each source's
    documents are put in the order of a seeded hash of ``doc_id`` and queued up to
    ``most`` times over. A document's virtual finish time is the source's tokens
    up to its end divided by the source's target. All queues are merged in the
    order of the finish times and cut where the running total reaches the sum of
    all sizes; a document that starts before the cut is taken whole.

    Within a source the cut falls after one document, so one row per source tells
    which documents are in. Columns added: ``source_size``, ``target``, ``times``.
    Rows with equal ``doc_id`` are taken together; empty documents (size 0) and null
    sources are ordinary rows; an empty table stays empty. Columns of those names
    in ``docs`` are replaced.
    """
    docs = docs.drop("source_size", "target", "times")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    queue = docs.select("source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), place.alias("_place"))
    totals = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources, rows = totals.agg(F.count("*"), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    bits = max(2, (rows // BLOCK_ROWS).bit_length())
    small = (lambda df: F.broadcast(df)) if sources <= BROADCAST_SOURCES else (lambda df: df)

    targets = source_targets(totals.drop("_rows"), cycle, most)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = _running(queue.withColumn("_block", F.shiftright("_place", 63 - bits)), ["source"], "_block", ["_place"], F.col("size"))
    joined = placed.join(small(named), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rounds = F.sequence(F.lit(0), F.least(F.lit(most - 1), F.ceil(F.col("target") / F.col("source_size")).cast("int")))
    finish = (F.col("_round") * F.col("source_size") + F.col("_sum")) / F.col("target")
    copies = (
        joined.where((F.col("size") > 0) & (F.col("target") > 0))
        .select("source", "size", "_place", "source_size", "target", "_sum", F.explode(rounds).alias("_round"))
        .withColumn("_finish", finish)
        .select("source", "size", "_place", "_round", "_finish", F.floor(F.col("_finish") * 2**bits).alias("_slice"))
    )
    merged = _running(copies, [], "_slice", ["_finish", F.col("source").asc_nulls_last()], F.col("size"))
    budget = totals.agg(F.sum("source_size").alias("_budget"))
    taken = merged.join(F.broadcast(budget), F.col("_sum") - F.col("size") < F.col("_budget"))
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("_round", "_place")).alias("_last"))
    cuts = named.join(last.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")
    times = F.when(F.col("size") > 0, F.col("_last._round") + F.when(place <= F.col("_last._place"), 1).otherwise(0))
    return (
        docs.join(small(cuts), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("times", F.coalesce(times, F.lit(0)).cast("int"))
        .drop("_source", "_last")
    )
