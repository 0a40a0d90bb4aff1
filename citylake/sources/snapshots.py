"""Immutable Parquet snapshots.

A merged table is written complete into a fresh folder and only then read back,
so a half-written snapshot is never seen and the snapshot being read is never
overwritten. Tables that a stream fills are in ``streaming.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.session import new_state_dir


def publish_snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a complete snapshot in a fresh folder under the shared state root and read it back."""
    path = new_state_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
