"""Jobs over the ``documents`` table under a root folder, one for each document operator.

Each returns one row per document (packing: per piece) with what its operator found,
reduced to numbers and digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.class_ngrams import score_documents
from citylake.llm.fair_mix import mix_sources
from citylake.llm.importance_quality import fit_quality, rate_documents
from citylake.llm.line_runs import drop_repeated_lines
from citylake.llm.packing import encode_pieces, pack
from citylake.llm.phrase_fingerprints import fingerprint_with_edits
from citylake.llm.secret_scan import scan_secrets
from citylake.llm.sharding import shard_rows
from citylake.llm.simhash_dedup import simhash_groups
from citylake.llm.text import WORD
from citylake.llm.token_files import read_documents, write_token_files
from citylake.llm.toxic_severity import fit_severity, grade_toxicity
from citylake.llm.word_runs import find_word_runs
from citylake.session import ensure_checkpoint_dir, new_state_dir
from citylake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: str | Column) -> Column:
    """Words in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def phrase_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each text and a half-replaced copy of it, with their likeness and that to the next document."""
    return fingerprint_with_edits(read_table(spark, root, "documents"))


def quality_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rate each text by plain rules and by its likelihood under documents labelled good against the whole corpus."""
    docs = read_table(spark, root, "documents")
    return rate_documents(docs, *fit_quality(docs, read_table(spark, root, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of each text over four-word shingles, and the near-duplicate group it belongs to."""
    groups = simhash_groups(read_table(spark, root, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes when sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    ensure_checkpoint_dir(spark)
    mixed = mix_sources(docs.checkpoint(), cycle=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of each text, learned from the labelled documents, and whether it is to be rejected."""
    docs = read_table(spark, root, "documents")
    model = fit_severity(docs, read_table(spark, root, "labels"))
    return grade_toxicity(docs.select("doc_id", "text"), model).drop("text")


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all token ids to sequence files and list what the files hold of each document."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    files = write_token_files(read_table(spark, root, "documents"), new_state_dir(spark, "token-files"), tokenizer, end_id=1)
    return read_documents(files)


def packed_pieces(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document, or the pieces of a long one, in training sequences of 2,048 tokens."""
    path = new_state_dir(spark, "pieces")
    pieces = encode_pieces(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=0)
    pieces.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "rank")
    return pack(stored)


def shuffled_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and tell each one's shard and slot."""
    text = F.coalesce("text", F.lit(""))
    told = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(told, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each text: counts of the three basic kinds, a digest of their places, and all places."""
    basic = ("assign", "access", "hex")
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256)
    return found.select("doc_id", *map(count, basic), digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each text under a class bigram model and under single word counts."""
    return score_documents(read_table(spark, root, "documents"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Repeated stretches of each text: how many, the one with most repeats, and digests of all and of the text without them."""
    found = find_word_runs(docs.select("doc_id", "text"))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", "runs", best.alias("best"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), "collapsed_sha256",
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop each line that an earlier document holds, and tell how many lines went and what is left."""
    rest = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"), new_state_dir(spark, "line-runs"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
