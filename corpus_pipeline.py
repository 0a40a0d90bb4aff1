"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote and returns a table with the columns of
``documents``; the last returns the pieces of every document with their place in a
sequence. ``run`` stores each stage's result in the shared state folder, so a lost
executor never sends the work back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.fair_mix import mix_sources
from citylake.llm.packing import encode_pieces, pack
from citylake.llm.queries import tokenizer_file, word_count
from citylake.llm.secret_scan import mask_secrets
from citylake.llm.simhash_dedup import one_of_each_group
from citylake.llm.toxic_severity import fit_severity, grade_toxicity
from citylake.session import new_state_dir
from citylake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents whose expected severity reaches the level learned from the labelled ones."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return grade_toxicity(docs, model, "_severity", "_toxic").where("not _toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes over four-word shingles are linked by four bits or fewer."""
    return one_of_each_group(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in a text by a mark; the document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; a repeated document is a repeated row."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    taken = mix_sources(sized).where("times > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all documents and place their pieces, ids included, in sequences of 2,048 tokens."""
    path = new_state_dir(spark, "pieces")
    encode_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0).write.option("compression", "zstd").parquet(path)
    return pack(spark.read.parquet(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_state_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
