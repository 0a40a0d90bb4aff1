"""Near-duplicate groups by SimHash: an inverted index of byte positions, count filtering, and verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylake.llm.components import components, forest
from citylake.llm.text import text_slices
from citylake.session import ensure_checkpoint_dir

BYTES = 8
SEED = 42
CHUNK = 4096
LINKS_HELD = 1_000_000


def fingerprints(texts: pa.Array, shingle: int = 4) -> np.ndarray:
    """The 64-bit SimHash of each text.

    A-Z are lower-cased; every run of ``shingle`` words, joined by spaces and hashed
    with XXH64, votes on each bit, and a bit is set if over half the hashes set it. A
    text with fewer words is one run; one without words has fingerprint 0.
    """
    hashes: list[int] = []
    counts = []
    for text in pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist():
        words = text.split()
        if len(words) <= shingle:
            counts.append(int(bool(words)))
            hashes += [xxh64_intdigest(b" ".join(words), SEED)] if words else []
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-shingle]]).tolist()
        hashes += [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
        counts.append(len(words) - shingle + 1)
    totals = np.array(counts, np.int64)
    owner = np.flatnonzero(totals)
    out = np.zeros(len(totals), np.uint64)
    if len(owner):
        values, firsts = np.array(hashes, np.uint64), (np.cumsum(totals) - totals)[owner]
        for bit in range(64):
            votes = np.add.reduceat(((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), firsts)
            out[owner] |= (2 * votes > totals[owner]).astype(np.uint64) << np.uint64(bit)
    return out


def index_keys(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two fingerprints within ``distance`` bits agree on all bytes of one set.

    They agree on at least ``8 - distance`` bytes. For a distance of 4 the sets are the
    twenty triples of Turan's construction, which meet every four positions: those inside
    one of three parts, and those with two positions in a part and one in the next.
    Other distances below 8 take every set of ``8 - distance`` positions.
    """
    if distance != 4:
        return list(combinations(range(BYTES), BYTES - distance))
    part = [0, 0, 0, 1, 1, 1, 2, 2]
    inside = [{(k, k, k) for k in range(3)}, {tuple(sorted((k, k, (k + 1) % 3))) for k in range(3)}]
    return [t for t in combinations(range(BYTES), 3) if tuple(sorted(part[i] for i in t)) in inside[0] | inside[1]]


def index_masks(distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` bits agree on all bits of one mask.

    From a distance of 8 on no byte need be equal, so the masks are ``distance + 1`` runs
    of bits, one of which holds no differing bit.
    """
    if distance < BYTES:
        return [sum(0xFF << (8 * p) for p in positions) for positions in index_keys(distance)]
    runs = min(distance, 8 * BYTES) + 1
    return [(1 << end) - (1 << start) for start, end in pairwise(8 * BYTES * k // runs for k in range(runs + 1))]


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Count filter, then verification: enough equal bytes at equal positions, and few enough differing bits."""
    differ = a ^ b
    shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    kept = np.flatnonzero(shared >= BYTES - distance)
    return kept[np.bitwise_count(differ[kept]) <= distance]


def group_links(group: np.ndarray, value: np.ndarray, side: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``group``: every pair is compared, and a spanning forest of the near ones returned.

    Rows with ``side`` 0 and 1 come from two chunks of a split group and are compared
    across; -1 marks a whole chunk, whose rows are compared among themselves.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, len(group)])
    ends = np.repeat(first + size, size)
    at, a, b, held = np.arange(len(group)), [], [], 0
    for gap in range(1, int(size.max(initial=1))):
        at = at[at + gap < ends[at]]
        pairs = at[(side[at] < 0) | (side[at] != side[at + gap])]
        found = pairs[near(value[pairs], value[pairs + gap], distance)]
        a.append(value[found])
        b.append(value[found + gap])
        held += len(found)
        if held > LINKS_HELD:
            x, y = forest(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
    return forest(np.concatenate(a), np.concatenate(b)) if a else (value[:0], value[:0])


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints within ``distance`` bits of each other, directly or in steps.

    ``prints`` has distinct ``fingerprint`` values (long). Each is posted under its bits in
    every mask. Values that share a posting are compared in one task; a long
    posting list is dealt into chunks, and every two chunks are compared by themselves.
    """
    masks = index_masks(distance)

    def key(mask: int) -> Column:
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))

    posted = prints.select("fingerprint", F.posexplode(F.array(*[key(m) for m in masks])).alias("_set", "_bytes"))
    long_lists = posted.groupBy("_set", "_bytes").count().where(F.col("count") > CHUNK)
    chunks = long_lists.select("_set", "_bytes", F.ceil(F.col("count") / CHUNK).cast("int").alias("_chunks"))
    dealt = posted.join(chunks, ["_set", "_bytes"], "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_chunks")).cast("int")
    # Chunk i meets chunk j in the task (i, j), i <= j.
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("_chunks") - 1),
        lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
            F.when(own == other, -1).otherwise((own > other).cast("int")).alias("side"),
        ),
    )
    tasks = dealt.select("fingerprint", "_set", "_bytes", F.explode(meetings).alias("_m")).select(
        F.xxhash64("_set", "_bytes", "_m.low", "_m.high").alias("group"), "fingerprint", F.col("_m.side").cast("int").alias("side"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch[c].to_numpy() for c in ("group", "fingerprint", "side")]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            rest = [r[last:] for r in rows]
            yield links([r[:last] for r in rows])
        if rest is not None:
            yield links(rest)

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        a, b = group_links(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), rows[2], distance)
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tasks.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of :func:`simhash_groups` with ``text_hash``, and ``root``: one fingerprint that stands for the whole group."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = fingerprints(batch["text"], shingle).view(np.int64)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(values), batch["text_hash"]], names=("doc_id", "fingerprint", "text_hash"))

    ensure_checkpoint_dir(docs.sparkSession)
    signed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, "doc_id long, fingerprint long, text_hash long").checkpoint()
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(link_fingerprints(prints.select("fingerprint"), distance))
    classes = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"),
    )
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "root", "component_id")
    return signed.join(named, "fingerprint")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal fingerprints
    are looked up once, however many documents share them. Null and empty texts have
    fingerprint 0 and are linked like any other; a missing ``doc_id`` never names a
    component unless all its members lack one. An empty table gives an empty result.
    """
    return _grouped(docs, shingle, distance).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``, then the smallest hash of its text.

    All columns are kept, and repeated rows stay once. A document without a ``doc_id``
    stays only where nothing in its group has one.
    """
    lead = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("lead")
    kept = _grouped(docs, shingle, distance).groupBy("root").agg(lead)
    # The same three keys find the leading rows and drop their repeats, so whole texts are shuffled once.
    keys = ["_unnamed", "_id", "_text"]
    wanted = kept.select(F.col("lead.unnamed").alias("_unnamed"), F.coalesce("lead.doc_id", F.lit(0)).alias("_id"), F.col("lead.text_hash").alias("_text"))
    own = [F.col("doc_id").isNull().alias("_unnamed"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("_id"), F.xxhash64("text").alias("_text")]
    return docs.select("*", *own).join(wanted, keys, "left_semi").dropDuplicates(keys).select(docs.columns)
