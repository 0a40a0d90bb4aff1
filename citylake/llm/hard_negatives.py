"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.session import ensure_checkpoint_dir

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
"""Negatives score between these percentages of the positive's score, both included."""

CELL_ROWS = 32_768
PAIRS_AT_ONCE = 1 << 20
CANDIDATES = "anchor_id long, score long, negative boolean, id long"
CANDIDATE_FIELDS = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("negative", pa.bool_()), ("id", pa.int64())])
TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
TRIPLE_FIELDS = pa.schema([(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in (f.split() for f in TRIPLES.split(", "))])


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that can take part, one per ``vec_id``, components as whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")).select("id", "row.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` highest allowed ones of their row; of equal ones the first."""
    if scores.shape[1] <= most:
        return allowed
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(ranked, -most, axis=1)[:, -most, None]
    above, level = ranked > least, (ranked == least) & allowed
    return above | (level & (np.cumsum(level, axis=1) <= most - above.sum(axis=1, keepdims=True)))


def _candidates(anchors: pa.Table, rows: pa.Table, window: tuple[int, int] | None, most: int) -> Iterator[pa.RecordBatch]:
    """What a cell of anchors and rows can add to the result, a bounded number of pairs at a time.

    Without a ``window`` these are the best rows of each anchor's own label, otherwise
    the best rows of other labels in the window of each of its positives.
    """
    rows = rows.sort_by("id")
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, rows))
    queries, others = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    if np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * width >= 2.0**53:
        queries, others = queries.astype(np.int64), others.astype(np.int64)
    ids, labels, names, own = rows["id"].to_numpy(), rows["label"].to_numpy(), anchors["id"].to_numpy(), anchors["label"].to_numpy()
    if window:
        counts = pc.list_value_length(anchors["positives"]).to_numpy()
        positives = _matrix(anchors["positives"], int(counts.max())).astype(np.int64)
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for part in (slice(first, first + step) for first in range(0, len(own), step)):
        scores = (queries[part] @ others.T).astype(np.int64)
        same = own[part, None] == labels
        if window:
            chosen = np.zeros(scores.shape, bool)
            for k in range(positives.shape[1]):
                low, high = (limit * positives[part, k, None] for limit in window)
                inside = ~same & (100 * scores >= low) & (100 * scores <= high) & (counts[part, None] > k)
                chosen |= _best(scores, inside, most)
        else:
            chosen = _best(scores, same & (ids != names[part, None]), most)
        row, column = np.nonzero(chosen)
        yield pa.record_batch([pa.array(x) for x in (names[part][row], scores[row, column], np.full(len(row), bool(window)), ids[column])],
                              names=["anchor_id", "score", "negative", "id"])


def score_in_cells(anchors: DataFrame, rows: DataFrame, window: tuple[int, int] | None, most: int) -> DataFrame:
    """Candidates of all anchors against all rows, in cells of at most about ``CELL_ROWS`` anchors and as many rows.

    Both sides are dealt out by a hash of their id, so a cell does not grow with a label,
    and each side travels once for every group of the other.
    """
    spark = rows.sparkSession
    n_rows, n_anchors = rows.count(), anchors.count()
    spread = min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_rows / 4096))
    across, down = max(1, spread, math.ceil(n_rows / CELL_ROWS)), max(1, math.ceil(n_anchors / CELL_ROWS))

    def dealt(side: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        renewed = [F.col(c).alias(c) for c in side.columns]  # both sides come from one table
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
        return side.select(*renewed, F.pmod(F.xxhash64("id"), F.lit(groups)).alias(own), copies.alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_candidates(left, right, window, most)) if len(left) and len(right) else []
        return pa.Table.from_batches(found, CANDIDATE_FIELDS)

    left = dealt(anchors, "_down", down, "_across", across).groupBy("_down", "_across")
    return left.cogroup(dealt(rows, "_across", across, "_down", down).groupBy("_down", "_across")).applyInArrow(search, CANDIDATES)


def open_windows(window: tuple[int, int], most: int):
    """One pass over candidates sorted by anchor, descending score, positives before negatives, and id.

    A positive opens a window for the negatives that follow; the window closes when it is
    full or the scores have fallen below it. Only the open windows are held.
    """
    low, high = window

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for name, score, negative, row in zip(*(c.to_pylist() for c in batch.columns)):
                if name != anchor:
                    anchor, windows = name, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < most and 100 * score >= low * w[1]]
                for w in windows:
                    if 100 * score <= high * w[1]:
                        w[2] += 1
                        out.append((anchor, w[0], w[2], row, w[1], score))
            yield pa.RecordBatch.from_pylist([dict(zip(TRIPLE_FIELDS.names, r)) for r in out], TRIPLE_FIELDS)

    return stream


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within the positive's window.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``id``.
    The score of two rows is the inner product of their vectors, each component multiplied by
    ``scale`` and rounded down; it has to fit in a long. Higher scores come first, equal ones by
    id. An anchor's positives are the first ``positives`` other rows of its label. Rows without
    an id, a label or a vector, and those with a null or non-finite component, take no part;
    rows that share an id count once (the smallest label, then vector). Shorter vectors count as
    filled up with zeros. An anchor without positives, or a positive whose window is empty, gives no row.

    Scores are filtered where they are computed, to what can still be among the first, and the
    rest is sorted by a shuffle on (anchor, descending score, id) and read as a stream. Nothing
    is grouped by label, so a common one is no burden.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = usable_rows(rows, scale).checkpoint()
    anchors = usable.where(is_anchor)
    best = first_per_anchor(score_in_cells(anchors, usable, None, positives), positives).checkpoint()
    opened = best.groupBy("anchor_id").agg(F.collect_list(F.col("score").cast("double")).alias("positives"))
    asked = anchors.join(opened, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = best.union(score_in_cells(asked, usable, window, negatives))
    order = ["anchor_id", F.desc("score"), "negative", "id"]
    return found.repartition("anchor_id").sortWithinPartitions(*order).mapInArrow(open_windows(window, negatives), TRIPLES)


def first_per_anchor(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best candidates of each anchor."""
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")
