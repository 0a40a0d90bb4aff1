from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from citylake.llm import simhash_dedup
from citylake.llm.components import components
from citylake.llm.simhash_dedup import fingerprints, index_keys, link_fingerprints, one_of_each_group, simhash_groups


def roots(values: list[int], distance: int) -> dict[int, int]:
    """Components by comparing every pair."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {v: find(v) for v in values}


def test_index_sets_meet_every_four_positions():
    sets = index_keys(4)
    assert len(sets) == 20
    assert all(any(set(s) <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    texts = ["One two  three\nfour five six", "a b", "", None, "x y x y x y x y x"]
    for text, own in zip(texts, fingerprints(pa.array(texts, pa.string()))):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [spark.range(1).select(F.xxhash64(F.lit(s))).first()[0] for s in shingles]
        assert int(own) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CHUNK", 40)  # so that posting lists are split
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(2**63), 2**63 - 1, 60)
    hot = [int(seeds[0]) ^ int(sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), False))) for _ in range(300)]
    rest = [int(s) ^ int(sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 7), False))) for s in seeds for _ in range(3)]
    values = sorted({*hot, *rest, *map(int, seeds)})
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == roots(values, 4)


def test_long_chains_are_one_component(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r["root"] for r in components(chain).collect()} == {0}


def test_odd_documents(docs, no_docs):
    found = {r["doc_id"]: r for r in simhash_groups(docs).collect()}
    assert found[1]["component_id"] == found[2]["component_id"] == 1
    assert [found[k]["component_id"] for k in (4, 5, 6)] == [4, 4, 4] and found[5]["fingerprint"] == 0
    assert simhash_groups(no_docs).count() == 0
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 7, 8, 9, 10]


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    """Made-up texts: three groups of near copies, with missing ids and an id that two texts share."""
    a, b, c = (" ".join(f"{k}{i}" for i in range(400)) for k in "abc")
    rows = [(None, a), (None, a + " end"), (None, b), (3, b + " end"), (7, c), (7, c + " end"), (7, c)]
    kept = [(r["doc_id"], r["text"][0]) for r in one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == [(3, "b"), (7, "c"), (None, "a")]


def test_wide_distances_link_fingerprints_without_an_equal_byte(spark):
    values = [0, 0x0101010101010101, 0x7F7F7F7F7F7F7F7F]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 8).collect()
    assert {frozenset((r["a"], r["b"])) for r in links} == {frozenset(values[:2])}
