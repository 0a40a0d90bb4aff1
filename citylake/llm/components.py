"""Connected components of a link table, by repeated jumps to the smallest known neighbour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.session import ensure_checkpoint_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that join the same nodes: each node with its component's smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        after = root.copy()
        np.minimum.at(after, root[x], low)
        np.minimum.at(after, root[y], low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    joined = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[joined], nodes[root[joined]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (``a``, ``b``).

    Each round sends every node's neighbours to its smallest one (first the larger
    neighbours, then the smaller ones) until nothing changes; that takes about the
    logarithm of the longest chain in rounds. Minima are taken before the shuffle,
    so a node with very many links is no burden, and each round is stored in the
    checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            large.join(small, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
