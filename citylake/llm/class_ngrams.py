"""Class-based bigram scoring: exchange clustering puts words in classes; classes predict each other and emit words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylake.llm.text import split_words, text_slices
from citylake.session import ensure_checkpoint_dir, new_state_dir

BLOCK_BYTES = 8_000_000  # a word is shuffled once a block, so larger blocks send fewer rows
CLASSES = 24
SEED_WORDS = 512
SWEEPS = 12
PRIOR = 10.0
NO_ID = -(2**63)
END, UNSEEN = CLASSES, CLASSES + 1
STATES = CLASSES + 2
DIGITS = 256 // (2 * CLASSES)
BLOCK = "block long, doc_ids binary, sizes binary, held_out binary, codes binary, words binary, counts binary"


def is_held_out(doc_id: int | None) -> bool:
    """One document in ten, by a checksum of its id; documents without an id are never learned from."""
    return zlib.crc32(str(doc_id).encode() if doc_id is not None else b"") % 10 == 0


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents: their words as codes, and the slice's distinct words with their training counts."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
        words = split_words(batch["text"], lower=True)
        ids = batch["doc_id"].to_pylist()
        held = np.array([is_held_out(i) for i in ids], bool)
        hashes = np.array([xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)
        # Frequent words get small codes, and the upper halves of all codes stand together: nearly all zero, they pack well.
        order = np.argsort(-np.bincount(words.codes, minlength=len(hashes)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        codes = rank[words.codes]
        counts = np.bincount(codes[~held[words.owners]], minlength=len(hashes)).astype(np.uint32)
        halves = codes.view(np.uint16).reshape(-1, 2).T
        arrays = [np.array([NO_ID if i is None else i for i in ids], np.int64), words.counts.astype(np.int32), held, halves, hashes[order], counts]
        yield pa.record_batch([[first + number], *[[a.tobytes()] for a in arrays]], names=[c.split()[0] for c in BLOCK.split(", ")])


def places_in(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word its place in the sorted ``vocabulary``, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    return np.where(vocabulary[at] == words, at, -1) if len(vocabulary) else np.full(len(words), -1)


class Block:
    """The documents of one row of the block table."""

    def __init__(self, row: dict):
        self.id = row["block"]
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.held = np.frombuffer(row["held_out"], bool)
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(2, -1).T.copy().view(np.uint32).ravel()
        self.words = np.frombuffer(row.get("words", b""), np.uint64)
        self.counts = np.frombuffer(row.get("counts", b""), np.uint32)
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def pairs(self) -> np.ndarray:
        """Places of words whose next word is in the same training document."""
        return np.flatnonzero((self.owners[1:] == self.owners[:-1]) & ~self.held[self.owners[1:]])


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word of a bigram count matrix, by the exchange algorithm.

    Words start dealt out by frequency. One word after the other moves to the class that
    raises the likelihood of the class bigram model most, until a sweep moves none.
    """
    size = len(pairs)
    own = np.argsort(np.argsort(-pairs.sum(axis=1), kind="stable")) % classes
    member = np.eye(classes)[own]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            member[w] = 0
            after, before, self_count = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= self_count
            rows = (_entropy(joint + after) - _entropy(joint)).sum(axis=1)
            columns = (_entropy(joint.T + before) - _entropy(joint.T)).sum(axis=1)
            diagonal = np.diag(joint)
            both = _entropy(diagonal + after + before + self_count) - _entropy(diagonal + after) - _entropy(diagonal + before) + _entropy(diagonal)
            left, right = joint.sum(axis=1) + before, joint.sum(axis=0) + after  # w's neighbours count wherever w goes
            totals = _entropy(left + after.sum() + self_count) - _entropy(left) + _entropy(right + before.sum() + self_count) - _entropy(right)
            best = int(np.argmax(rows + columns + both - totals))
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += self_count
            member[w, best] = 1
            own[w] = best
            moved += best != old
        if not moved:
            break
    return own


def _seed_classes(blocks: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, their classes, and the log of the smoothed class transitions among them."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], np.uint32)
                seen = np.flatnonzero(counts)
                yield pa.record_batch({"word": np.frombuffer(row["words"], np.int64)[seen], "n": counts[seen].astype(np.int64)})

    found = blocks.select("words", "counts").mapInArrow(trained, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "word").limit(words).toPandas()["word"].to_numpy(np.int64)
    vocabulary = np.sort(top.view(np.uint64))
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                at = places_in(vocabulary, block.words)[block.codes]
                here = block.pairs()
                here = here[(at[here] >= 0) & (at[here + 1] >= 0)]
                total += np.bincount(at[here] * size + at[here + 1], minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"pair": seen, "n": total[seen]})

    sums = blocks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[sums["pair"].to_numpy(np.int64)] = sums["n"].to_numpy(np.float64)
    pairs = pairs.reshape(size, size)
    own = exchange_classes(pairs)
    member = np.eye(CLASSES)[own]
    joint = member.T @ pairs @ member + 1
    return vocabulary, own, np.log(joint / joint.sum(axis=1, keepdims=True))


def pack_counts(cells: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of cells (word times ``2 * CLASSES`` plus neighbour) as bytes: how many bytes each word has, and all bytes.

    A byte is the neighbour plus ``2 * CLASSES`` times k and stands for 8 to the power k, so
    a single neighbour takes one byte and a thousand take a few.
    """
    digits = (counts[:, None] >> 3 * np.arange(DIGITS)) & np.array([7] * (DIGITS - 1) + [-1])
    codes = (cells % (2 * CLASSES))[:, None] + 2 * CLASSES * np.arange(DIGITS)
    sizes = np.bincount(cells // (2 * CLASSES), digits.sum(axis=1), width).astype(np.int64)
    return sizes, np.repeat(codes.ravel(), digits.ravel()).astype(np.uint8)


def unpack_counts(owners: np.ndarray, packed: np.ndarray, width: int) -> np.ndarray:
    """The sums of packed counts per owner (rows) and neighbour (columns)."""
    worth = 8.0 ** (packed // (2 * CLASSES))
    return np.bincount(owners * 2 * CLASSES + packed % (2 * CLASSES), worth, width * 2 * CLASSES).reshape(-1, 2 * CLASSES)


def _tell_neighbours(blocks: DataFrame, vocabulary: np.ndarray, own: np.ndarray) -> DataFrame:
    """One row per block and distinct word: its training count, and what its neighbours there tell of its class.

    ``told`` counts the neighbours from the seed vocabulary by their class, plus ``CLASSES`` if
    they follow the word (see :func:`pack_counts`), so a common word sends little more than a
    rare one. Seed words have their class and are told nothing.
    """

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                at = places_in(vocabulary, block.words)
                classes = np.where(at >= 0, own[at] if len(own) else 0, -1)[block.codes]
                here, width, cells = block.pairs(), len(block.words), []
                for side, word, mate in ((0, here + 1, here), (CLASSES, here, here + 1)):
                    told = (classes[mate] >= 0) & (classes[word] < 0)
                    cells.append(block.codes[word[told]].astype(np.int64) * 2 * CLASSES + side + classes[mate[told]])
                sizes, packed = pack_counts(*np.unique(np.concatenate(cells), return_counts=True), width)
                told = [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(packed)]
                yield pa.record_batch({
                    "word": block.words.view(np.int64), "block": np.full(width, block.id), "place": np.arange(width, dtype=np.int32),
                    "n": block.counts.astype(np.int64), "told": pa.Array.from_buffers(pa.binary(), width, told),
                })

    return blocks.mapInArrow(tell, "word long, block long, place int, n long, told binary")


def _choose_classes(told: DataFrame, vocabulary: np.ndarray, own: np.ndarray, follow: np.ndarray) -> DataFrame:
    """For every word of every block its training count in all blocks, and the class that its neighbours in all blocks suit best.

    This is the exchange step for every word beyond the seed vocabulary, whose classes stay as they are.
    ``known`` is the count times ``CLASSES`` plus the class; ``first`` marks one row of each word. Words
    never seen in training are left out.
    """
    suits = np.concatenate([follow, follow.T])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            words = batch["word"].to_numpy()
            last = int(np.searchsorted(words, words[-1])) if len(words) else 0
            if last:
                yield whole_words([*rest, batch.slice(0, last)])
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield whole_words(rest)

    def whole_words(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(parts)
        words = rows["word"].to_numpy()
        first = np.diff(words, prepend=words[:1] - 1) != 0
        word = np.cumsum(first) - 1
        totals = np.bincount(word, rows["n"].to_numpy()).astype(np.int64)
        packed = np.frombuffer(b"".join(rows["told"].to_pylist()), np.uint8)
        owners = np.repeat(word, pc.binary_length(rows["told"]).to_numpy())
        counts = unpack_counts(owners, packed, len(totals))
        # Rounded, so that a tie is a tie whatever words are summed beside it.
        best = np.round(counts @ suits, 6).argmax(axis=1)
        at = places_in(vocabulary, words[first].view(np.uint64))
        classes = np.where(at >= 0, own[at] if len(own) else 0, best)
        found = pa.record_batch({"block": rows["block"], "place": rows["place"], "known": (totals * CLASSES + classes)[word], "first": first})
        return found.filter(pa.array(totals[word] > 0))

    dealt = told.repartition("word").sortWithinPartitions("word")
    return dealt.mapInArrow(choose, "block long, place int, known long, first boolean")


def _document_counts(block: Block, totals: np.ndarray, classes: np.ndarray, base: np.ndarray, emit: np.ndarray, ends: tuple[float, float]) -> pa.RecordBatch:
    """What scoring needs of each document: sums over its words, and how often each class follows each."""
    n = len(block.sizes)
    known = totals > 0
    state = np.where(known, classes, UNSEEN)[block.codes]
    # Every document is its words and an end, and begins as if after an end.
    places = np.arange(len(state)) + block.owners
    line = np.full(len(state) + n, END)
    line[places] = state
    owner = np.repeat(np.arange(n), block.sizes + 1)
    before = np.concatenate([[END], line[:-1]])
    once = np.zeros(len(line), bool)
    once[places] = (totals == 1)[block.codes]
    once &= ~block.held[owner]
    width = STATES * STATES + STATES
    cells = np.concatenate([owner * width + before * STATES + line, owner[once] * width + STATES * STATES + before[once]])
    cells, counts = np.unique(cells, return_counts=True)
    cuts = np.searchsorted(cells, np.arange(n + 1) * width).astype(np.int32)
    sums = [np.bincount(block.owners, v[block.codes], n) for v in (known, base, emit)]
    return pa.record_batch({
        "doc_id": pa.array(block.doc_ids, mask=block.doc_ids == NO_ID), "held_out": block.held,
        "n_tokens": block.sizes.astype(np.int64) + 1, "n_known": sums[0].astype(np.int64) + int(ends[1] > 0),
        "base": sums[1] + ends[0], "emitted": sums[2],
        "cells": pa.ListArray.from_arrays(cuts, pa.array((cells % width).astype(np.int32))),
        "times": pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
    })


def transition_logs(counts: np.ndarray) -> np.ndarray:
    """Log of P(next class | class) from the counts of all cells, smoothed towards the classes' overall shares.

    A word never seen in training is one more event. Its chance after a class is
    that of words seen only once, as far as they are known there.
    """
    joint, once = counts[: STATES * STATES].reshape(STATES, STATES).astype(float), counts[STATES * STATES :].astype(float)
    joint[:, UNSEEN] = 0
    after = joint.sum(axis=1)
    total = max(after.sum(), 1.0)
    share = joint.sum(axis=0) + 0.01
    share[UNSEEN] = 0
    share /= share.sum()
    new = (once + PRIOR * (once.sum() + 0.5) / (total + 1)) / (after + PRIOR)
    new = np.minimum(new, 0.5)
    chance = (joint + PRIOR * share) / (after + PRIOR)[:, None] * (1 - new)[:, None]
    chance[:, UNSEEN] = new
    return np.log(np.maximum(chance, 1e-300))


def score_documents(docs: DataFrame, seed_words: int = SEED_WORDS) -> DataFrame:
    """The log10 probability of every whole text under a class bigram model, and under single word counts.

    The model learns from nine documents in ten (see :func:`is_held_out`) and counts all their
    words. The ``seed_words`` most frequent words are clustered by exchange; every other word
    takes the class that its neighbours in all those documents suit best.
    Returned: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score``, ``score``. Null and empty texts are an end alone; repeated
    rows count each; an empty table gives an empty result.

    Documents are encoded once into blocks of a few megabytes, stored in the shared state
    folder; each block then meets the counts and classes of its own distinct words.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_state_dir(spark, "class-ngrams")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode_blocks, BLOCK).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    vocabulary, own, follow = _seed_classes(blocks, seed_words)
    chosen = _choose_classes(_tell_neighbours(blocks, vocabulary, own), vocabulary, own, follow)
    chosen.write.option("compression", "zstd").parquet(f"{path}-words")
    looked_up = spark.read.parquet(f"{path}-words")
    sizes = looked_up.where("first").groupBy((F.col("known") % CLASSES).alias("own")).agg(
        F.count("*").alias("words"), F.sum(F.expr(f"known div {CLASSES}")).alias("tokens"),
    )
    by_class = {r["own"]: (r["words"], r["tokens"]) for r in sizes.collect()}

    def training_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"n": [sum(int((~np.frombuffer(h, bool)).sum()) for b in batches for h in b["held_out"].to_pylist())]})

    ends = blocks.select("held_out").mapInArrow(training_documents, "n long").agg(F.sum("n")).first()[0] or 0
    tokens = ends + sum(t for _, t in by_class.values())
    distinct = sum(w for w, _ in by_class.values()) + int(ends > 0)
    mass = np.array([by_class.get(c, (0, 0))[1] for c in range(CLASSES)], float)
    floor = np.log10(tokens + 0.1 * (distinct + 1))
    end = (float(np.log10(ends + 0.1) - floor), float(ends))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            block = Block(row)
            found, classes = np.zeros((2, int(block.codes.max(initial=0)) + 1), np.int64)
            place, known = right["place"].to_numpy(), right["known"].to_numpy()
            found[place], classes[place] = known // CLASSES, known % CLASSES
            emit = np.where(found > 0, np.log(np.maximum(found, 1) / np.maximum(mass[classes], 1)), 0)
            rows.append(_document_counts(block, found, classes, np.log10(found + 0.1) - floor, emit, end))
        return pa.Table.from_batches(rows, None if rows else counted)

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, emitted double, cells array<int>, times array<int>"
    numbers = pa.list_(pa.int32())
    counted = pa.schema(list(zip(
        [k.split()[0] for k in kinds.split(", ")],
        [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), numbers, numbers],
    )))
    stats = blocks.drop("words", "counts").groupBy("block").cogroup(looked_up.drop("first").groupBy("block")).applyInArrow(meet, kinds)
    stats.write.option("compression", "zstd").parquet(f"{path}-documents")
    stats = spark.read.parquet(f"{path}-documents")

    def sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES * STATES + STATES)
        for batch in batches:
            total += np.bincount(batch["cells"].flatten().to_numpy(), batch["times"].flatten().to_numpy(), len(total))
        yield pa.record_batch({"cell": np.arange(len(total)), "n": total.astype(np.int64)})

    sums = stats.where("not held_out").select("cells", "times").mapInArrow(sum_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(STATES * STATES + STATES, np.int64)
    counts[sums["cell"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    logs = np.concatenate([transition_logs(counts).ravel(), np.zeros(STATES)])

    @F.pandas_udf("double")
    def transitions(cells: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([float(logs[c] @ t) for c, t in zip(cells, times)], dtype="float64")

    score = (transitions("cells", "times") + F.col("emitted")) / float(np.log(10))
    return stats.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), score.alias("score"),
    )
