"""Document quality: plain text rules, then how much likelier hashed n-grams are in trusted text than in the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylake.llm.cutoff import rejection_level
from citylake.llm.text import Words, split_words, text_slices

BUCKETS = 1 << 16
PRIOR = 4 * BUCKETS
LEVEL_DECIMALS = 4
MIXER = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours, and the text each belongs to."""
    values = np.array([xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    owners = words.owners
    joined = np.flatnonzero(owners[1:] == owners[:-1])
    pairs = (values[joined] * MIXER + values[joined + 1]) * MIXER
    return (np.concatenate([values, pairs]) >> np.uint64(48)).astype(np.int64), np.concatenate([owners, owners[joined]])


class Weights(NamedTuple):
    """Log of the ratio trusted to corpus for each bucket of n-grams."""

    ratio: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """Mean log-likelihood ratio per n-gram of each text; 0 for a text without words."""
        buckets, owners = ngram_buckets(words)
        n = len(words.counts)
        return np.bincount(owners, self.ratio[buckets], n) / np.maximum(np.bincount(owners, minlength=n), 1)


def fit_weights(docs: DataFrame, trusted: DataFrame) -> Weights:
    """Count the n-grams of the whole corpus, and of all trusted documents in it.

    ``trusted`` names documents by ``doc_id``. Every task sends one count per bucket and
    side. The trusted multinomial is drawn towards the corpus by the weight of
    ``PRIOR`` n-grams, so that few trusted documents say little about rare n-grams.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in text_slices(batches):
            buckets, owners = ngram_buckets(split_words(batch["text"], lower=True))
            of_trusted = pc.is_valid(batch["trusted"]).to_numpy(zero_copy_only=False)[owners]
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[of_trusted], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.record_batch({"bucket": seen, "corpus": totals[0][seen], "trusted": totals[1][seen]})

    sums = marked.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, trusted long").groupBy("bucket")
    found = sums.agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, found["bucket"].to_numpy(np.int64)] = found[["corpus", "trusted"]].to_numpy(np.float64).T
    corpus = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    target = (counts[1] + PRIOR * corpus) / (counts[1].sum() + PRIOR)
    return Weights(np.log(target / corpus))


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that stand in a window of three words found twice or more in the text."""
    owners, codes = words.owners, words.codes.astype(np.uint64)
    at = np.flatnonzero(owners[2:] == owners[:-2]) if len(codes) > 2 else np.empty(0, np.int64)
    covered = np.zeros(len(codes), bool)
    if len(at):
        windows = np.stack([(codes[at] << np.uint64(32)) | codes[at + 1], (owners[at].astype(np.uint64) << np.uint64(32)) | codes[at + 2]])
        order = np.lexsort(windows)
        equal = (windows[:, order[1:]] == windows[:, order[:-1]]).all(axis=0)
        again = at[order[np.r_[equal, False] | np.r_[False, equal]]]
        for k in range(3):
            covered[again + k] = True
    return np.bincount(owners[covered], minlength=len(words.counts))


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[Weights, float]:
    """Weights and threshold from ``labels`` (``doc_id``, ``quality`` 1 for trusted documents, 0 for poor ones).

    One labelled document in five is kept out of the trusted ones. All of these tell where
    trusted and poor documents part, counted by their score to ``LEVEL_DECIMALS`` places;
    without any, nothing is rejected by its score.
    """
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    weights = fit_weights(docs, labels.where("quality = 1").where(~apart))
    known = labels.where(apart & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rated = rate_documents(docs.where(apart), weights, -np.inf).where("not base_failed").select("doc_id", "score").join(known, "doc_id")
    level = F.round("score", LEVEL_DECIMALS).alias("level")
    counted = rated.groupBy(level, (F.col("quality") == 0).alias("poor")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    if counted.empty:
        return weights, -np.inf
    return weights, -rejection_level(-counted["level"].to_numpy(), counted["poor"].to_numpy(bool), counted["n"].to_numpy())


def rate_documents(docs: DataFrame, weights: Weights, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Counts, rules and verdict for every whole ``text``; null and empty texts have no words and fail.

    ``base_failed``: under 50 words, or more than half of them repeat. ``score`` is the mean
    log-likelihood ratio per n-gram, and ``kept`` holds for all others that score at
    least ``threshold``. Rows are rated one by one, so repeated rows get equal results.
    Of the columns of ``docs``, those in ``keep`` are passed on.
    """
    kinds = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean"
    )
    names = [*keep, *[c.split()[0] for c in kinds.split(", ")]]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.fill_null(batch["text"], "")
            words = split_words(texts)
            sizes = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.codes]
            repeats = repeated_words(words)
            failed = (words.counts < 50) | (100 * repeats > 50 * words.counts)
            score = weights.score(split_words(texts, lower=True))
            lines = [duplicate_lines(t) for t in texts.to_pylist()]
            symbols = pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64)
            chars = np.bincount(words.owners, sizes, len(texts)).astype(np.int64)
            columns = [words.counts, chars, symbols, np.array(lines, np.int64), repeats, failed, score, ~failed & (score >= threshold)]
            yield pa.record_batch([*[batch[c] for c in keep], batch["doc_id"].cast(pa.int64()), *map(pa.array, columns)], names=names)

    kept = docs.select("doc_id", "text", *keep)
    return kept.mapInArrow(rate, ", ".join([*[f"`{c}` {t}" for c, t in kept.dtypes[2:]], kinds]))
