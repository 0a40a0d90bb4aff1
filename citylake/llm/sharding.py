"""Reproducible shuffle of a corpus into shards: a keyed permutation of row numbers tells shard and slot."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.ordering import with_row_numbers

ROUNDS = 6


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = values + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class RowPermutation:
    """A permutation of 0..count-1 that needs no table: a Feistel network with cycle walking.

    The network permutes the smallest power of four that holds ``count``. A value
    that lands at ``count`` or beyond is encrypted again until it lands below it,
    which takes fewer than four steps on average and keeps the map one-to-one.
    """

    def __init__(self, count: int, seed: int = 0):
        self.count = count
        self.half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
        self.keys = [int(k) for k in _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % 2**63)]

    def _network(self, x: np.ndarray, back: bool) -> np.ndarray:
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> half, x & mask
        if back:
            for key in reversed(self.keys):
                left, right = right ^ (_mix(left, key) & mask), left
        else:
            for key in self.keys:
                left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    def _walk(self, values: np.ndarray, back: bool) -> np.ndarray:
        out = self._network(np.asarray(values).astype(np.uint64), back)
        while len(outside := np.flatnonzero(out >= self.count)):
            out[outside] = self._network(out[outside], back)
        return out.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(rows, back=False)

    def row(self, places: np.ndarray) -> np.ndarray:
        """The row number found at each place."""
        return self._walk(places, back=True)


def shard_rows(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``: the table shuffled into shards whose row counts differ by one at most.

    Rows are numbered in the order of ``key`` (equal or missing keys by a hash of
    the row), the number is permuted, and the place dealt out in turn: shard =
    place mod ``shards``, slot = place div ``shards``. Any reader can compute both
    from a row number, and find the row number of any slot with
    :class:`RowPermutation`. An empty table gives an empty result. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    permutation = RowPermutation(docs.count(), seed)

    @F.pandas_udf("long")
    def placed(rows: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(rows.to_numpy()))

    ties = [F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")])]
    numbered = with_row_numbers(docs.drop("shard", "slot"), key, "_row", ties).withColumn("_row", placed("_row"))
    return numbered.select(
        "*", (F.col("_row") % shards).cast("int").alias("shard"), F.floor(F.col("_row") / shards).alias("slot"),
    ).drop("_row")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; its files follow each other in the order of the slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
