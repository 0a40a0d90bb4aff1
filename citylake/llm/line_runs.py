"""Dropping lines that an earlier document already holds, with the hashes of all seen lines kept in sorted runs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 2
LEAST_CHARACTERS = 10
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["_hash", "_hash2"]


def line_key(line: Column) -> Column:
    """A line without white space around it, A-Z in lower case; ``lower`` would change other letters too."""
    inner = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(inner) == F.char_length(inner), F.lower(inner)).otherwise(F.translate(inner, UPPER, LOWER))


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """One row per line of at least ``least`` characters: its document, number and 128-bit hash."""
    lines = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.posexplode(F.split("text", "\n")).alias("_line", "line"))
    keys = lines.select("_doc", "_text", "_line", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least)
    return keys.select("_doc", "_text", "_line", F.xxhash64("key").alias(HASH[0]), F.xxhash64(F.lit(1), "key").alias(HASH[1]))


class SeenLines:
    """The lines of all batches so far: sorted runs of hashes in levels, each with the document that holds its line.

    A batch is reduced to one row per line hash and merge-anti-joined with every run, so
    no hash is in two runs; what remains becomes a run of its own. Once a level has
    ``fan`` runs, the next batch first compacts them into one run of the next level: there
    are few runs to join, and a hash is rewritten only a logarithmic number of times.
    Runs are bucketed by hash and never move in a join; only the batch is shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, fan: int = FAN, least: int = LEAST_CHARACTERS):
        self.spark, self.folder, self.fan, self.least = spark, folder, fan, least
        self.levels: list[list[DataFrame]] = [[]]

    def _store(self, hashes: DataFrame) -> DataFrame:
        """Write a run under ``folder``. Only a table can have buckets; once it is resolved its name goes, and the files stay."""
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        hashes.write.bucketBy(buckets, *HASH).sortBy(*HASH).option("path", f"{self.folder}/{name}").saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan:
                merged = runs[0]
                for run in runs[1:]:
                    merged = merged.union(run)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._store(merged.repartition(*HASH)))
                self.levels[level] = []

    def add(self, docs: DataFrame) -> DataFrame:
        """Take a batch and return it without the lines that an earlier document holds, with ``n_lines`` and ``n_dropped``.

        Earlier documents are those of former batches and those with a smaller ``doc_id``
        in this one; rows sharing a ``doc_id`` are one document, and rows without one are
        the last. Lines count as equal without regard to A-Z case and to white space
        around them; those under ``least`` characters always stay. A null text has one
        empty line and stays null. ``n_lines`` counts before dropping. Columns of these two
        names are replaced; all others are kept, repeated rows included.
        """
        docs = docs.drop("n_lines", "n_dropped")
        self._compact()
        fresh = _lines(docs, self.least).groupBy(*HASH).agg(F.min("_doc").alias("_holder"))
        for runs in self.levels:
            for run in runs:
                fresh = fresh.join(run.hint("merge"), HASH, "left_anti")
        held = self._store(fresh)
        self.levels[0].append(held)

        lines = _lines(docs, self.least).alias("l")
        same = [F.col(f"l.{h}") == F.col(f"r.{h}") for h in HASH]
        repeated = lines.join(held.alias("r"), [*same, F.col("_doc").eqNullSafe(F.col("_holder"))], "left_anti")
        dropped = repeated.groupBy("_doc", "_text").agg(F.collect_set("_line").alias("_dropped"))
        found = docs.withColumn("_own", F.xxhash64("text")).join(
            dropped, [F.col("doc_id").eqNullSafe(F.col("_doc")), F.col("_own") == F.col("_text")], "left"
        )
        split = found.withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n"))
        numbered = split.withColumn("n_lines", F.size("_lines").cast("long"))
        rest = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
        kept = F.array_join(F.transform(rest, lambda i: F.get("_lines", i)), "\n")
        return numbered.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)).select(
            *docs.columns, "n_lines", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped")
        )


def drop_repeated_lines(docs: DataFrame, folder: str, batches: int = 4, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Take a whole table in batches of ascending ``doc_id`` (a number), so that the smallest one keeps each line."""
    seen = SeenLines(docs.sparkSession, folder, least=least)
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0]
    cuts = sorted(set(cuts or []))
    parts = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        upto = F.col("doc_id") <= high if high is not None else F.lit(True)
        last = F.col("doc_id").isNull() if high is None else F.lit(False)
        parts.append(seen.add(docs.where((above & upto) | last)))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
