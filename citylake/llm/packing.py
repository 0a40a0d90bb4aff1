"""Packing documents into training sequences: best-two-fit over the counts of each length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.encoding import ENCODED_BYTES, encoder
from citylake.llm.text import text_slices


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode every document, add ``end_id``, and cut what is longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). The
    first piece of a cut document takes the remainder, all others are full. Null texts
    count as empty and give the end id alone. ``part`` and ``rank`` number the pieces of
    one length within the task that made them, for :func:`pack`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches, limit=ENCODED_BYTES):
            ids, sizes = encode.encode(batch["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (sizes - (pieces - 1) * capacity)[owner]
            lengths = np.where(piece == 0, first, capacity)
            starts = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            ranks = seen[lengths] + _rank_among_equals(lengths)
            seen += np.bincount(lengths, minlength=capacity + 1)
            offsets = pa.array(np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.record_batch(
                [batch["doc_id"].cast(pa.int64()).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(lengths), data,
                 pa.array(np.full(len(owner), part, np.int32)), pa.array(ranks)],
                names=("doc_id", "piece", "start", "length", "ids", "part", "rank"),
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, part int, rank long")


def _rank_among_equals(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones come before it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered)
    return ranks


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-two-fit over ``counts[length]``: how often to build a bin, and how many documents of each length it takes.

    A bin is filled greedily with the longest documents that still fit. Then its
    shortest document makes way for the two unpacked ones that fill the widened gap
    best, if together they are longer. Equal lengths are interchangeable, so the same
    bin is built as long as the counts allow, and the whole plan works on one count
    per length.
    """
    left = counts.astype(np.int64).copy()
    plan = []
    while len(sizes := np.flatnonzero(left)):
        taken: dict[int, int] = {}
        gap, top = capacity, len(sizes) - 1
        while top >= 0 and gap >= sizes[0]:
            top = min(top, int(np.searchsorted(sizes, gap, side="right")) - 1)
            if top < 0:
                break
            size = int(sizes[top])
            use = min(gap // size, int(left[size]))
            taken[size] = use
            gap -= use * size
            top -= 1
        if gap:
            least = min(taken)
            left[list(taken)] -= list(taken.values())
            pair = _best_pair(left, gap + least)
            left[list(taken)] += list(taken.values())
            if pair and sum(pair) > least:
                taken[least] -= 1
                for size in pair:
                    taken[size] = taken.get(size, 0) + 1
                taken = {s: n for s, n in taken.items() if n}
        times = min(int(left[s]) // n for s, n in taken.items())
        for size, n in taken.items():
            left[size] -= n * times
        plan.append((times, taken))
    return plan


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum of at most ``room``."""
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return None
    mates = np.searchsorted(sizes, room - sizes, side="right") - 1
    same = (mates >= 0) & (sizes[mates] == sizes) & (left[sizes] < 2)
    mates = np.where(same, mates - 1, mates)
    sums = np.where(mates >= 0, sizes + sizes[mates], -1)
    best = int(np.argmax(sums))
    return (int(sizes[best]), int(sizes[mates[best]])) if sums[best] > 0 else None


def places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: pieces numbered ``first`` to ``last`` go ``each`` to a bin, from ``bin`` on, the first at ``at``."""
    rows, numbered, first_bin = [], {}, 0
    for times, taken in plan:
        at = 0
        for size, n in taken.items():
            first = numbered.get(size, 0)
            numbered[size] = first + times * n
            rows.append((size, first, numbered[size] - 1, n, first_bin, at))
            at += size * n
        first_bin += times
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each row in sequences of at most ``capacity`` tokens.

    ``pieces`` is one stored result of :func:`encode_pieces`, with any other columns; it is
    read twice. Pieces of one length are interchangeable, so a piece's number among all of
    its length tells its place: its rank in its part, after those of the parts before. Only
    the number of pieces of each length reaches the driver, and the plan made from it, which
    the capacity bounds, goes back to the tasks. Ids are shuffled once and never sorted.
    Repeated rows are packed each; an empty table stays empty.
    """
    spark = pieces.sparkSession
    sums = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = spark.createDataFrame(
        places(plan_bins(counts, capacity)), "length long, _first long, _last long, _each long, _bin long, _at long",
    )
    numbered = pieces.join(bases.hint("shuffle_hash"), ["part", "length"]).withColumn("_number", F.col("_base") + F.col("rank"))
    within = F.col("_number") - F.col("_first")
    kept = [c for c in pieces.columns if c not in ("part", "rank")]
    return numbered.join(F.broadcast(plan), "length").where("_number between _first and _last").select(
        *kept,
        (F.col("_bin") + F.expr("(_number - _first) div _each")).alias("sequence_id"),
        (F.col("_at") + within % F.col("_each") * F.col("length")).alias("offset"),
    )
