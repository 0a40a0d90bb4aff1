"""Fingerprints from locally consistent parsing: shared passages give shared phrase names wherever they stand."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.ordering import with_ranges
from citylake.llm.text import text_slices

SKETCH = 64
FIRST_LEVEL = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _names(values: np.ndarray) -> np.ndarray:
    """A 32-bit name for each value, the same in every text."""
    x = values * FACTOR
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(np.uint32)


def _name_runs(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One name for each run of symbols that begins at ``firsts``, from the symbols and their order."""
    sizes = np.diff(np.append(firsts, len(symbols)))
    values = _names(symbols.astype(np.uint64) + np.uint64(1)).astype(np.uint64)
    out = values[firsts]
    for step in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > step)
        out[longer] = (out[longer] * FACTOR) ^ values[firsts[longer] + step]
    return _names(out)


def _join_repeats(symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace every run of one symbol by a name for symbol and length; afterwards neighbours differ."""
    changes = np.empty(len(symbols), bool)
    changes[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=changes[1:])
    changes |= begins
    firsts = np.flatnonzero(changes)
    if len(firsts) == len(symbols):
        return symbols, begins
    sizes = np.diff(np.append(firsts, len(symbols))).astype(np.uint64)
    kept = symbols[firsts]
    long = np.flatnonzero(sizes > 1)
    kept[long] = _names((kept[long].astype(np.uint64) << np.uint64(32)) | sizes[long])
    return kept, begins[firsts]


def _toss_coins(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where phrases begin: at the peaks of labels that each symbol gets from its few left neighbours.

    A label is the place of the lowest bit in which a symbol differs from the one before
    it, and that bit. Neighbours still differ after it, and three rounds bring any
    alphabet down to a handful of labels, so peaks are never far apart.
    """
    labels = symbols
    for _ in range(3):
        before = np.empty_like(labels)
        before[0] = 0
        before[1:] = labels[:-1]
        before[begins] = ~labels[begins]
        differ = labels ^ before
        low = differ & (~differ + labels.dtype.type(1))
        place = np.bitwise_count(low - labels.dtype.type(1))
        labels = (place << 1) | ((labels & low) != 0).astype(np.uint8)
    peak = begins.copy()
    inner = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~begins[2:]
    peak[1:-1] |= inner
    return peak


def phrases(texts: pa.Array, first_level: int = FIRST_LEVEL) -> tuple[np.ndarray, np.ndarray]:
    """The text and the name of every phrase from ``first_level`` of the hierarchy upwards.

    Level 0 are the code points. Each level joins repeats, cuts the sequence into phrases
    and names them; the names are the next level's symbols. A phrase depends on its own
    characters and a few before it only. A text that has shrunk to one symbol contributes
    it once, whatever its level, so every text but an empty one has a phrase.
    """
    raw = pc.fill_null(texts, "")
    sizes = pc.utf8_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = np.frombuffer("".join(raw.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner_of = np.flatnonzero(sizes)
    begins = np.zeros(len(symbols), bool)
    begins[(np.cumsum(sizes) - sizes)[owner_of]] = True
    owners, names, level = [], [], 0
    while len(symbols):
        symbols, begins = _join_repeats(symbols, begins)
        firsts = np.flatnonzero(_toss_coins(symbols, begins))
        symbols, begins, level = _name_runs(symbols, firsts), begins[firsts], level + 1
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(symbols)))
        done = lengths == 1
        if level >= first_level:
            owners.append(np.repeat(owner_of, lengths))
            names.append(symbols)
        else:
            owners.append(owner_of[done])
            names.append(symbols[starts[done]])
        if done.any():
            alive = np.repeat(~done, lengths)
            symbols, begins, owner_of = symbols[alive], begins[alive], owner_of[~done]
    return (np.concatenate(owners), np.concatenate(names)) if owners else (np.empty(0, np.int64), np.empty(0, np.uint32))


def sketches(texts: pa.Array, size: int = SKETCH) -> list[np.ndarray]:
    """The ``size`` smallest distinct phrase names of each text, ascending; none for an empty text."""
    owners, names = phrases(texts)
    keys = np.unique((owners.astype(np.uint64) << np.uint64(32)) | names)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    small = keys.astype(np.uint32)
    return [small[a : min(a + size, b)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def as_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, size: int = SKETCH) -> float:
    """Estimated share of phrases in common, 0 to 1: twice the shared ones over all of both texts.

    The smallest names of both sketches together are a fair sample of the union. Two
    empty sketches are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:size]
    shared = len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)
    return 2 * shared / (1 + shared)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and a copy whose second half is taken from the next document.

    The next document is the one with the next smaller ``doc_id``; after the last comes the
    first. Of a text of n characters, the last n // 2 are replaced by the first as many of
    the next text, or all it has. Returned: ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and how alike the text is to its edit and to the next text.

    Texts are shuffled once, into ranges of ids; the first row of each range also goes to the
    range before it in order. Null texts count as empty, rows without an id come last, and rows
    that repeat an id follow each other in the order of their hash. An only document is its own
    next one.
    """
    kinds = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    ranged = with_ranges(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "doc_id", "_range")
    slim = ranged.groupBy("_range").agg(F.max("doc_id").alias("_head"), F.count("doc_id").alias("_ids"))
    heads = [(r["_range"], r["_head"]) for r in slim.orderBy(F.desc("_range")).collect()]  # one row per range
    follows = [(r, head, heads[k - 1][0]) for k, (r, head) in enumerate(heads)]
    table = docs.sparkSession.createDataFrame(follows, "_range int, _head long, _previous int")
    tie = F.xxhash64("text")
    led = ranged.join(F.broadcast(table), "_range").withColumn("_leads", F.col("doc_id").eqNullSafe(F.col("_head")))
    targets = F.when(F.col("_leads"), F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("c")), F.struct(F.col("_previous").alias("r"), F.lit(True).alias("c"))))
    copies = led.select("doc_id", "text", F.explode(F.coalesce(targets, F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("c"))))).alias("_to"))
    placed = copies.select(F.col("_to.r").alias("_range"), F.col("_to.c").alias("_copy"), "doc_id", "text")
    ordered = placed.repartition("_range").sortWithinPartitions("_range", "_copy", F.col("doc_id").desc_nulls_last(), tie)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in text_slices(batches):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            if table.num_rows > 1:
                yield compared(table.to_batches()[0])
            rest = table.slice(table.num_rows - 1)

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Rows of ``batch`` against the row after them; the last row only serves the one before it."""
        texts, copy = batch["text"].to_pylist(), batch["_copy"].to_pylist()
        own = [k for k in range(len(texts) - 1) if not copy[k]]
        edits = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in own]
        plain, edited = sketches(batch["text"]), sketches(pa.array(edits, pa.string()))
        rows = [
            pa.array([len(texts[k]) for k in own], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edits], pa.string()),
            pa.array([as_text(plain[k]) for k in own], pa.string()),
            pa.array([as_text(e) for e in edited], pa.string()),
            pa.array([likeness(plain[k], e) for k, e in zip(own, edited)], pa.float64()),
            pa.array([likeness(plain[k], plain[k + 1]) for k in own], pa.float64()),
        ]
        return pa.record_batch([batch["doc_id"].take(pa.array(own, pa.int64())), *rows], names=[c.split()[0] for c in kinds.split(", ")])

    return ordered.mapInArrow(compare, kinds)
