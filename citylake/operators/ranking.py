"""Top-1 per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    ``row_number() == 1`` lets Catalyst plan a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per group: a hot key does
    not move all its rows. NULL keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    return ranked if rank_col else ranked.drop(name)


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, checked by counting at most ``max_rows + 1``.

    Beyond the bound the plain DataFrame is returned and the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
