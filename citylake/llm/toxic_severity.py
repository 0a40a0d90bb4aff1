"""Toxicity as a severity grade: ordinal regression with one weight per text feature and ordered thresholds."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.cutoff import rejection_level
from citylake.llm.text import WORD, split_words, text_slices
from citylake.session import ensure_checkpoint_dir

SAMPLE = 4_000
FEATURES = 4_000
GRADES = 4
PREFIXES = (4, 5, 6)
OFTEN = 3
TIMES_AS_LIKELY = 20
FOLDS = 3
EDGES = ".,;:!?\"'()[]{}<>*#&%$|-_"


def word_features(word: str) -> list[str]:
    """The word in lower case without punctuation around it, and its beginnings, which catch compounds."""
    word = word.strip(EDGES).lower()
    return [word, *[f"{word[:n]}~" for n in PREFIXES if len(word) >= n]] if word else []


def text_features(text: str | None) -> tuple[int, Counter[str]]:
    """The number of words of a text, and how often each feature occurs.

    A beginning that is harmless once may tell a lot when it keeps coming, so one found
    ``OFTEN`` times or more is a feature of its own.
    """
    words = re.findall(WORD, text or "")
    found = Counter(f for w in words for f in word_features(w))
    return len(words), found + Counter(often(f) for f, n in found.items() if n >= OFTEN and f[-1] == "~")


def often(feature: str) -> str:
    return f"{feature}{OFTEN}"


class SeverityModel(NamedTuple):
    """Cumulative link model: P(grade <= k) = logistic(threshold k - weights * features); a feature found n times counts log2(1 + n)."""

    weights: dict[str, float]
    thresholds: np.ndarray
    reject_at: float = 0.5

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text; null and empty texts have no features."""
        words = split_words(texts)
        known = [[f for f in word_features(w) if f in self.weights or often(f) in self.weights] for w in words.distinct.to_pylist()]
        telling = np.fromiter(map(bool, known), bool, len(known))[words.codes] if known else np.empty(0, bool)
        counts: Counter[tuple[int, str]] = Counter()
        for owner, code in zip(words.owners[telling].tolist(), words.codes[telling].tolist()):
            counts.update((owner, f) for f in known[code])
        total = np.zeros(len(texts))
        for (owner, feature), n in counts.items():
            total[owner] += self.weights.get(feature, 0) * np.log2(1 + n) + (self.weights.get(often(feature), 0) if n >= OFTEN else 0)
        return expected_grade(total, self.thresholds)


def expected_grade(total: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The sum over k of P(grade > k)."""
    return (1 / (1 + np.exp(np.clip(thresholds[None, :] - total[:, None], -50, 50)))).sum(axis=1)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, steps: int = 1000, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the largest penalised likelihood, by gradient steps with momentum.

    The design matrix is given by its non-zero entries. Thresholds are a first one and
    positive gaps, so they stay in order.
    """
    top = int(grades.max()) if len(grades) else 0
    params = np.concatenate([np.zeros(width + 1), np.zeros(max(top - 1, 0))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:width], np.exp(params[width + 1 :])
        bounds = np.concatenate([[-np.inf], params[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        total = np.bincount(rows, weights[columns] * values, len(grades))
        with np.errstate(over="ignore"):
            below, upto = (1 / (1 + np.exp(-(bounds[grades + k] - total))) for k in (0, 1))
        chance = np.maximum(upto - below, 1e-12)
        pull = (below + upto - 1) / len(grades)
        slope = np.zeros(top + 2)
        np.add.at(slope, grades + 1, upto * (1 - upto) / chance)
        np.add.at(slope, grades, -below * (1 - below) / chance)
        slope = slope[1:-1] / len(grades)
        tail = np.cumsum(slope[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, pull[rows] * values, width) - penalty * weights, tail[:1], tail[1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        params = params + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1 :]))])


def grade_documents(toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents, 1 to 3 for toxic ones by the share of telling words in them, in equal thirds."""
    grades = np.zeros(len(toxic), np.int64)
    if toxic.any():
        cuts = np.quantile(share[toxic], [k / (GRADES - 1) for k in range(1, GRADES - 1)])
        grades[toxic] = 1 + np.searchsorted(cuts, share[toxic], side="left")
    return grades


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> SeverityModel:
    """Learn from at most ``sample`` toxic and ``sample`` clean labelled documents, those with the smallest hashes.

    Labels tell toxic from clean only. Features that are ``TIMES_AS_LIKELY`` in a toxic
    document as in a clean one are counted first (the ``features`` most significant, if there
    are more); their share of a toxic document's words gives its grade; then weights and
    thresholds are fitted to the grades. The rejection level comes from documents graded by
    models of the others. Without labelled documents of both kinds the model has no weights
    and grades everything 0. A labelled ``doc_id`` that repeats counts once for each text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.xxhash64("doc_id"), "doc_id"]
    known = labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    chosen = known.where("toxic").orderBy(*order).limit(sample).unionByName(known.where("not toxic").orderBy(*order).limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates().select("text", "toxic").checkpoint()
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return SeverityModel({}, np.full(GRADES - 1, np.inf))

    def features_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, int, Counter[str]]]:
        for batch in text_slices(batches):
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                yield toxic, *text_features(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for toxic, _, found in features_of(batches):
            seen[toxic].update(found.keys())
        names = list(seen[1])
        yield pa.record_batch({"feature": pa.array(names, pa.string()), "toxic": pa.array([seen[1][f] for f in names], pa.int64()), "clean": pa.array([seen[0][f] for f in names], pa.int64())})
        rest = [f for f in seen[0] if f not in seen[1]]
        yield pa.record_batch({"feature": pa.array(rest, pa.string()), "toxic": pa.array([0] * len(rest), pa.int64()), "clean": pa.array([seen[0][f] for f in rest], pa.int64())})

    def odds(name: str, total: int) -> Column:
        return F.log((F.col(name) + 0.5) / (total - F.col(name) + 0.5))

    sums = texts.mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    shares = [(F.col(name) + 0.5) / (totals[kind] + 1) for name, kind in (("toxic", True), ("clean", False))]
    marks = sums.where((F.col("toxic") >= 5) & (shares[0] > TIMES_AS_LIKELY * shares[1])).withColumn("z", (odds("toxic", totals[True]) - odds("clean", totals[False])) / spread)
    names = [r["feature"] for r in marks.where("z > 3").orderBy(F.desc("z"), "feature").limit(features).collect()]
    place = {f: k for k, f in enumerate(names)}

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, n, found in features_of(batches):
            own = {place[f]: c for f, c in found.items() if f in place}
            yield pa.record_batch({
                "toxic": [toxic], "share": [sum(own.values()) / max(n, 1)],
                "columns": pa.array([list(own)], pa.list_(pa.int32())), "counts": pa.array([list(own.values())], pa.list_(pa.int32())),
            })

    rows = texts.mapInArrow(design, "toxic boolean, share double, columns array<int>, counts array<int>").toPandas()
    grades = grade_documents(rows["toxic"].to_numpy(bool), rows["share"].to_numpy(np.float64))
    at = np.repeat(np.arange(len(rows)), rows["columns"].map(len))
    columns, counts = (np.concatenate([*rows[c], []]).astype(np.int64) for c in ("columns", "counts"))
    values = np.log2(1 + counts)

    def fit(train: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights, thresholds and the severity of all documents, learned from some."""
        own = train[at]
        weights, thresholds = fit_ordinal((np.cumsum(train) - 1)[at[own]], columns[own], values[own], grades[train], len(names))
        return weights, thresholds, expected_grade(np.bincount(at, weights[columns] * values, len(grades)), thresholds)

    fold, held_out = np.arange(len(grades)) % FOLDS, np.zeros(len(grades))
    for k in range(FOLDS):
        held_out[fold == k] = fit(fold != k)[2][fold == k]
    weights, thresholds, _ = fit(fold >= 0)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds, rejection_level(held_out, grades > 0))


def grade_toxicity(docs: DataFrame, model: SeverityModel, severity: str = "severity", toxic: str = "toxic") -> DataFrame:
    """Add ``severity``, the expected grade (0 clean to 3), and ``toxic``, whether it reaches the model's rejection level.

    Every whole text is graded; null and empty texts have no features and count as clean.
    The last two arguments name the new columns; columns of those names are replaced, all others kept.
    """
    docs = docs.drop(severity, toxic)
    names = [*docs.columns, severity, toxic]

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grades = model.severity(pc.fill_null(batch["text"], ""))
            yield pa.record_batch([*batch.columns, pa.array(grades), pa.array(grades >= model.reject_at)], names=names)

    return docs.mapInArrow(grade, ", ".join([*[f"`{c}` {t}" for c, t in docs.dtypes], f"`{severity}` double, `{toxic}` boolean"]))
