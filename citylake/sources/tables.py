"""Access to the landed tables under a root folder: one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def latest_extract(df: DataFrame, column: str = "extract_time") -> DataFrame:
    """Rows of the newest extract only.

    The newest stamp is a one-row aggregate, so the semi-join broadcasts a single
    row; on a table partitioned by extract the filter prunes partitions.
    """
    newest = df.agg(F.max(column).alias("_newest_extract"))
    return df.join(F.broadcast(newest), F.col(column) == F.col("_newest_extract"), "left_semi")
